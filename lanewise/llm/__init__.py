"""LLM training data preparation: filtering, deduplication, scoring, formatting, mixing and archiving.

Documents are rows with an integer ``doc_id`` and a ``text`` column. Unless an operator states otherwise, null text is
treated as empty, words are delimited by ASCII whitespace, and empty input produces empty output. Operators that add
columns overwrite existing columns of the same name, and filters return all input columns unchanged, regardless of their
names. The only memory requirement is that a single document's text fits in a task's memory.
"""

import sys

from lanewise.session import register_pickle_by_value

register_pickle_by_value(sys.modules[__name__])
