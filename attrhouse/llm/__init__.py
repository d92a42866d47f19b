"""Text corpus preparation for language models: filtering, deduplication, search and packing.

Document operators take a DataFrame with a bigint ``doc_id`` and a string ``text``. Null text is
treated as empty, and invalid UTF-8 as U+FFFD. Other columns are never read, regardless of their
names. If an operator passes them through, its output columns overwrite any with the same name.

Row-level transformations are exposed as column functions. Cross-row operators materialize their
intermediate results in the session's shared directory, so they tolerate executor loss.
"""
