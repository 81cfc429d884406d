"""Strict parsing of numbers and JSON from strings. Malformed input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from acequia.functions.numeric import finite_or_null

# Spark's built-in casts are more lenient: they also accept "1d", "0x1p3" and "Infinity".
DECIMAL_PATTERN = r"\A *[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)? *\z"
INTEGER_PATTERN = r"\A *[+-]?\d+ *\z"


def decimal_number(text: Column) -> Column:
    """Parse a finite decimal as a double, ignoring surrounding spaces. Return null for anything else."""
    return F.when(text.rlike(DECIMAL_PATTERN), finite_or_null(text.try_cast("double")))


def truncated_number(text: Column) -> Column:
    """Parse a decimal and truncate it to an int, so "2.0" becomes 2. Return null on overflow."""
    return decimal_number(text).try_cast("int")


def integer_number(text: Column) -> Column:
    """Parse an integer as a bigint, ignoring surrounding spaces. Return null if it is invalid or overflows."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_json_object(text: Column) -> Column:
    """Parse exactly one JSON object into a document for the `get_json_*` functions, or null if invalid.

    Spark's parser stops after the first value and ignores trailing content. To detect it, the text
    is wrapped in a two-element array whose second element is a checksum of the text. The parser
    only reaches the checksum if it consumes the entire text.
    """
    checksum = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]"))
    )
    # Use a lambda so the value can be validated and returned without being parsed twice.
    validated = F.filter(
        F.array(wrapped),
        lambda parsed: F.try_variant_get(parsed, "$[1]", "bigint") == checksum,
    )
    return F.when(text.rlike(r"\A\s*\{"), F.get(validated, 0))


def get_json_value(document: Column, path: str, data_type: str) -> Column:
    """Extract the value at a path such as `$.main.temp` as `data_type`, or null if the cast fails."""
    return F.try_variant_get(document, path.replace("$", "$[0]", 1), data_type)


def get_json_number(document: Column, path: str) -> Column:
    """Extract the finite JSON number at `path`. Strings and booleans are not coerced."""
    return F.when(
        is_json_number(get_json_value(document, path, "variant")),
        finite_or_null(get_json_value(document, path, "double")),
    )


def get_json_string(document: Column, path: str) -> Column:
    """Extract the unescaped JSON string at `path`. Other types are not coerced."""
    value_type = F.schema_of_variant(get_json_value(document, path, "variant"))
    return F.when(value_type == "STRING", get_json_value(document, path, "string"))


def is_json_number(value: Column) -> Column:
    """Check whether a variant that Spark can cast to a number is numeric rather than a string or boolean."""
    return ~F.schema_of_variant(value).isin("STRING", "BOOLEAN")
