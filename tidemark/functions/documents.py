"""Typed access to JSON documents through Spark's variant type.

`from_json` silently coerces the number 5 into a string field. A variant preserves each value's JSON type,
so a document can be validated against a *shape*, a lightweight schema: a dict for an object, a one-element
list for an array, and one of the constants below for a scalar.
"""

from __future__ import annotations

from tidemark.functions.sql import quoted

Shape = dict | list | str

# Predicate templates that check a value's variant type.
STRING_CHECK = "{type} = 'STRING'"
OPTIONAL_STRING_CHECK = "coalesce({type}, 'VOID') IN ('STRING', 'VOID')"
INTEGER_CHECK = "{type} RLIKE '^(BIGINT|DECIMAL.(19|[23][0-9]),0.)$'"


def json_object(text: str) -> str:
    """Parse the text as a variant if it is exactly one complete JSON object; otherwise return null."""
    # The parser ignores trailing content after the first value. To detect it, wrap the text in an array
    # and check that the second element is the sentinel appended here.
    sentinel = f"xxhash64({text})"
    pair = f"try_parse_json(concat('[', {text}, ',', {sentinel}, ']'))"
    value = f"IF(try_variant_get(pair, '$[1]', 'bigint') = {sentinel}, try_variant_get(pair, '$[0]'), NULL)"
    object_start_pattern = quoted(r"^\s*\{")
    return f"IF({text} RLIKE {object_start_pattern}, transform(array({pair}), pair -> {value})[0], NULL)"


def has_array(document: str, path: str) -> str:
    """Check whether the variant has an array at `path`."""
    return f"(try_variant_get({document}, '$.{path}', 'array<variant>') IS NOT NULL)"


def shape_to_spark_type(shape: Shape, leaf_type: str) -> str:
    """Convert a shape to a Spark type string, using `leaf_type` for every scalar."""
    if isinstance(shape, dict):
        fields = ", ".join(
            f"`{name}`: {shape_to_spark_type(child, leaf_type)}"
            for name, child in shape.items()
        )
        return f"struct<{fields}>"
    if isinstance(shape, list):
        return f"array<{shape_to_spark_type(shape[0], leaf_type)}>"
    return leaf_type


def find_invalid_field(value: str, shape: Shape, path: str) -> str:
    """Return the path of a field that doesn't match the shape, or null if all fields are valid.

    `value` must have the type `shape_to_spark_type(shape, "variant")`.
    """
    if isinstance(shape, dict):
        errors = (
            find_invalid_field(f"{value}.`{name}`", child, f"{path}.{name}")
            for name, child in shape.items()
        )
        nested_error = f"coalesce({', '.join(errors)})"
    elif isinstance(shape, list):
        item = f"item{path.count('[]')}"
        nested_error = f"array_min(transform({value}, {item} -> {find_invalid_field(item, shape[0], path + '[]')}))"
    else:
        is_valid = shape.format(type=f"schema_of_variant({value})")
        return f"IF({is_valid}, NULL, {quoted(path)})"
    return f"IF({value} IS NULL, {quoted(path)}, {nested_error})"
