"""Operators that prepare large text collections for language-model training.

Each module holds one operator with a general interface; ``reports`` applies
each of them to a folder of tables and states its result as one row per input
row.  Functions sent to Python workers are shipped by value, so executors need
no copy of this package.
"""

from tableworks.session import ship_by_value

ship_by_value(__name__)
