"""Message templates and error signatures.

A template masks the variable parts of a log message so that messages that differ
only in ids, numbers or spacing share one signature:

1. each UUID (8-4-4-4-12 hex digits of either case, between word boundaries) becomes ``<UUID>``;
2. each maximal run of Unicode decimal digits becomes ``<NUM>``;
3. each maximal run of Unicode white space becomes one space, and the ends are trimmed.

The signature is the first 16 hex digits, upper case, of the SHA-256 of the template's
UTF-8 bytes. A blank message has neither.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from loglens.functions.text import is_blank

UUID_PATTERN = (
    r"(?U)\b[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\b"
)
DIGITS_PATTERN = r"(?U)\d+"
SPACES_PATTERN = r"(?U)\s+"


def message_template(message: Column) -> Column:
    masked = F.regexp_replace(message, UUID_PATTERN, "<UUID>")
    masked = F.regexp_replace(masked, DIGITS_PATTERN, "<NUM>")
    collapsed = F.trim(F.regexp_replace(masked, SPACES_PATTERN, " "))
    return F.when(~is_blank(message), collapsed)


def signature_of_template(template: Column) -> Column:
    return F.upper(F.substring(F.sha2(template, 256), 1, 16))


def error_signature(message: Column) -> Column:
    return signature_of_template(message_template(message))
