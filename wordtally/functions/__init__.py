"""Column expressions shared by every job.  All are built-in Spark SQL
expressions, so they run inside whole-stage code generation."""
from wordtally.functions.text import (
    fold_case, normalize_host, report_line, scrub_letters, word_tokens,
    year_prefix, year_status,
)

__all__ = [
     "fold_case", "normalize_host",
    "report_line", "scrub_letters", "word_tokens", "year_prefix", "year_status",
    
]
