"""DataFrame transformations. Storage paths and publishing of outputs are handled by ``plans``."""
