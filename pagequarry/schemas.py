"""Names and schemas of the input tables."""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

DIMENSION = 384

_STRING = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()
_VECTOR = ArrayType(FloatType())


@dataclass(frozen=True)
class Table:
    """A table's published name and schema."""

    name: str
    schema: StructType

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


def _define_table(name: str, **columns: DataType) -> Table:
    return Table(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


_FILE_COLUMNS = {"path": _STRING, "modified_at": _TIME, "content": BinaryType()}
_CHUNK_COLUMNS = {
    "chunk_id": _STRING,
    "chunk_int_id": _LONG,
    "source": _STRING,
    "page_num": _INT,
    "chunk_index": _INT,
    "content": _STRING,
}

STORED_FILES = _define_table("stored_files", **_FILE_COLUMNS)
DROP_FILES = _define_table("drop_files", **_FILE_COLUMNS)
# A store that accepts uploads also records which upload wrote each file.
STORE = _define_table("stored_files", **_FILE_COLUMNS, upload_seq=_LONG)
UPLOADS = _define_table(
    "uploads",
    upload_seq=_LONG,
    uploaded_at=_TIME,
    filename=_STRING,
    content=BinaryType(),
)
DOC_PAGES = _define_table("doc_pages", source=_STRING, page_num=_INT, text=_STRING)
EMBEDDED_CHUNKS = _define_table("embedded_chunks", **_CHUNK_COLUMNS, embedding=_VECTOR)
INDEX_VECTORS = _define_table("index_vectors", chunk_int_id=_LONG, embedding=_VECTOR)
INDEX_METADATA = _define_table("index_metadata", **_CHUNK_COLUMNS)
QUESTIONS = _define_table(
    "questions",
    query_id=_LONG,
    asked_at=_TIME,
    query=_STRING,
    top_k=_INT,
    embedding=_VECTOR,
)
# Jobs that embed the questions themselves need only these columns.
QUESTION_TEXTS = _define_table("questions", query_id=_LONG, query=_STRING, top_k=_INT)
API_REQUESTS = _define_table(
    "api_requests",
    request_id=_LONG,
    received_at=_TIME,
    client_id=_LONG,
    endpoint=_STRING,
    body=_STRING,
)
HIT_LOG = _define_table(
    "hit_log",
    request_id=_LONG,
    slot=_INT,
    chunk_int_id=_LONG,
    score=DoubleType(),
    logged_at=_TIME,
)
RELEVANCE_LABELS = _define_table(
    "relevance_labels", query_id=_LONG, chunk_int_id=_LONG, grade=_INT
)
DOCUMENTS = _define_table("documents", doc_id=_LONG, text=_STRING)
BENCHMARK = _define_table("benchmark", item_id=_LONG, text=_STRING)
