"""Parse JSON messages with or without a known schema.

Parsing follows the same rules as ingestion: single quotes are accepted, and trailing text after the
object is ignored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from swipelake.schemas import extend_schema

_CORRUPT_RECORD_COLUMN = "_flawed_text"

# JSON type by a value's first character, with strings marked by a leading space. Anything else is a number.
_JSON_TYPES = {
    " ": "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def members(text: Column | str) -> Column:
    """Parse top-level members as strings, keeping order and duplicates. Null unless `text` starts with an object."""
    return F.from_json(text, "map<string, string>")


def parse_complete_object(text: Column | str, schema: StructType) -> Column:
    """Parse `text` into an array of one `schema` struct, which is null unless `text` starts with a complete object.

    Spark's parser treats a syntax error inside a requested field as a type mismatch and keeps the other
    fields. The few records flagged as corrupt are therefore reparsed without types, so that a record's
    validity does not depend on the schema.
    """

    def validate(parsed: Column) -> Column:
        return F.when(
            parsed[_CORRUPT_RECORD_COLUMN].isNull()
            | members(parsed[_CORRUPT_RECORD_COLUMN]).isNotNull(),
            parsed.dropFields(_CORRUPT_RECORD_COLUMN),
        )

    read_schema = extend_schema(schema, **{_CORRUPT_RECORD_COLUMN: StringType()})
    return F.transform(
        F.array(
            F.from_json(
                text, read_schema, {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN}
            )
        ),
        validate,
    )


def parse_marked_members(text: Column | str) -> Column:
    """Parse like `members`, but prefix every key and string value with a space.

    Spark's parser returns the same string for 7 and "7". Inserting a space after each quote distinguishes them
    without affecting the message's validity. Quotes inside a string also get a trailing space.
    """
    for quote in "\"'":
        text = F.replace(text, F.lit(quote), F.lit(quote + " "))
    return members(text)


def json_type_codes(marked_members: Column | str) -> Column:
    """Encode the JSON types of the values from `parse_marked_members` as a string, one character per value."""
    first_chars = F.array_join(
        F.transform(F.map_values(marked_members), lambda value: value.substr(1, 1)),
        "",
        "n",
    )
    return F.translate(first_chars, "-123456789", "0" * 10)


def json_type_name(code: Column) -> Column:
    """Return the JSON type name for a code from `json_type_codes`."""
    type_names = F.create_map(
        *(F.lit(item) for pair in _JSON_TYPES.items() for item in pair)
    )
    return F.coalesce(F.try_element_at(type_names, code), F.lit("number"))
