"""Text and embedding preprocessing for language model training.

Operators take documents with the columns `doc_id`, `text` and `source`, or vectors with `vec_id`
and `embedding`. Operators that add columns overwrite existing columns of the same name and
preserve all others. The rest of the library does not depend on this package.
"""
