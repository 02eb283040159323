"""Column expressions shared by the jobs; all are Spark built-ins."""

from roadwatch.functions.feed import clean_line, line_fields, line_is_valid, line_problem
from roadwatch.functions.tokens import token_pieces, tokens_of
from roadwatch.functions.time import event_time, segment_set_string, segment_bit

__all__ = [
    "clean_line", "line_fields", "line_is_valid", "line_problem",
    "token_pieces", "tokens_of", "event_time", "segment_set_string", "segment_bit",
]
