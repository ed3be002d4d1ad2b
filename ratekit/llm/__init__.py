"""Operators that prepare web-scale text for training language models.

Each module holds one operator over DataFrames with its own general
interface; ``jobs`` applies them to whole tables. Nothing else in the library
imports this subpackage.
"""

from ratekit.session import ship_library_code

ship_library_code()
