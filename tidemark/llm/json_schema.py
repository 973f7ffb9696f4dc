"""Validate JSON values against JSON Schemas in a Spark SQL expression. Both are data, so schemas can vary by row.

Supported at any depth: `type`, `enum`, `const`, `multipleOf`, `pattern`, numeric bounds, size bounds on strings, arrays
and objects, `prefixItems`, `items`, `uniqueItems`, `properties`, `patternProperties`, `propertyNames`, `required`,
`additionalProperties`, `allOf`, `anyOf`, `oneOf`, `not`, local `$ref`s, and the boolean schemas `true` and `false`.
Annotations, including `format`, are ignored. Validation fails closed: a keyword in `UNSUPPORTED_KEYWORDS`, an invalid
regex, an unresolvable reference or an unparseable schema produces an `unsupported_schema` error.

A *node* pairs part of the value with the subschema that applies to it. Its `trail` lists the combinator branches taken
to reach it, innermost first, and `seen` lists the references followed since the last descent into the value.
"""

from __future__ import annotations

from tidemark.functions.sql import case_when, quoted

# Assertion keywords from current and earlier JSON Schema drafts that aren't implemented.
UNSUPPORTED_KEYWORDS = (
    "if",
    "contains",
    "dependentRequired",
    "dependentSchemas",
    "dependencies",
    "additionalItems",
    "unevaluatedItems",
    "unevaluatedProperties",
    "$dynamicRef",
    "$recursiveRef",
)

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
_TRAIL_TYPE = (
    "array<struct<id: bigint, place: int, options: int, path: string, keyword: string>>"
)
_NODES_TYPE = f"array<struct<path: string, value: variant, rules: variant, seen: array<string>, trail: {_TRAIL_TYPE}>>"
_ERRORS_TYPE = f"array<struct<trail: {_TRAIL_TYPE}, text: string>>"
_NESTING_KEYWORD_PATTERN = quoted(
    r'"(?:\w*[pP]roperties|propertyNames|\w*[iI]tems|allOf|anyOf|oneOf|not|[$]ref)"'
)

# The first character of a serialized JSON value determines its type.
_TYPE_BY_FIRST_CHAR = """map('{', 'object', '[', 'array', '"', 'string', 't', 'boolean', 'f', 'boolean', 'n', 'null')"""
_NODE_JSON_TYPE = f"coalesce(try_element_at({_TYPE_BY_FIRST_CHAR}, left(to_json(node.value), 1)), 'number')"
_NULL_SCHEMA = "parse_json('null')"
_NODE_AS_NUMBER = "try_cast(node.value AS double)"
_NODE_AS_OBJECT = f"try_cast(node.value AS {_OBJECT})"
_NODE_AS_ARRAY = f"try_cast(node.value AS {_ARRAY})"


def _get_keyword(keyword: str, sql_type: str = "variant") -> str:
    return f"""try_variant_get(node.rules, '$["{keyword}"]', '{sql_type}')"""


_PATTERN = _get_keyword("pattern", "string")


def _let(name: str, value: str, body: str) -> str:
    """Bind `value` to `name` in `body`, evaluating it once. Spark does no subexpression elimination inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _is_valid_regex(pattern: str) -> str:
    return f"try_reflect('java.util.regex.Pattern', 'compile', {pattern}) IS NOT NULL"


def _matches_pattern(text: str, pattern: str) -> str:
    """Build a regex match that evaluates to null if the pattern is null or invalid."""
    return f"IF({pattern} IS NOT NULL AND {_is_valid_regex(pattern)}, {text} RLIKE {pattern}, NULL)"


def _flat_map_combinators(body: str) -> str:
    """Flat-map `body` over the non-empty combinators of `node`, each bound to `choice` (`keyword`, `options`)."""
    branches = {
        "anyOf": _get_keyword("anyOf", _ARRAY),
        "oneOf": _get_keyword("oneOf", _ARRAY),
        "not": f"array({_get_keyword('not')})",
    }
    structs = ", ".join(
        f"named_struct('keyword', '{name}', 'options', {options})"
        for name, options in branches.items()
    )
    return f"""flatten(transform(
        filter(array({structs}), choice -> get(choice.options, 0) IS NOT NULL), choice -> {body}))"""


def _extend_trail(branch_index: str) -> str:
    """Prepend one branch of `choice` to the trail of the `node` at the current `level` and `place`."""
    branch = f"""named_struct('id', shiftleft(xxhash64(level, place, choice.keyword), 20) + {branch_index} + 1,
        'place', {branch_index}, 'options', size(choice.options), 'path', node.path, 'keyword', choice.keyword)"""
    return f"array_prepend(node.trail, {branch})"


def _unsupported_rule_errors() -> str:
    """Emit an error if `node` has an unsupported rule. Its trail is empty, so no combinator can suppress it."""
    patterns = f"array_append(coalesce(map_keys({_get_keyword('patternProperties', _OBJECT)}), array()), {_PATTERN})"
    keywords = f"map_keys(try_cast(node.rules AS {_OBJECT}))"
    is_unsupported = f"""coalesce(
        arrays_overlap({keywords}, array({', '.join(map(quoted, UNSUPPORTED_KEYWORDS))}))
            OR exists(array_compact({patterns}), pattern -> NOT {_is_valid_regex('pattern')}),
        to_json(node.rules) NOT IN ('true', 'false'))"""
    error = f"named_struct('trail', CAST(array() AS {_TRAIL_TYPE}), 'text', node.path || ': unsupported_schema')"
    return f"IF({is_unsupported}, array({error}), array())"


def _node_errors() -> str:
    """Collect the errors of `node` itself. Each combinator adds a placeholder with null text, to be resolved later."""
    allowed_types = f"coalesce({_get_keyword('type', 'array<string>')}, array({_get_keyword('type', 'string')}))"
    is_integer = f"kind = 'number' AND {_NODE_AS_NUMBER} % 1 = 0"
    enum_values = (
        f"transform({_get_keyword('enum', _ARRAY)}, choice -> to_json(choice))"
    )
    exclusive_min = _get_keyword("exclusiveMinimum", "double")
    exclusive_max = _get_keyword("exclusiveMaximum", "double")
    has_duplicates = f"array_size(array_distinct(transform({_NODE_AS_ARRAY}, item -> to_json(item)))) < array_size({_NODE_AS_ARRAY})"
    decimal_type = "decimal(38, 18)"
    divisor = _get_keyword("multipleOf", "double")
    decimal_remainder = f"try_mod(try_cast(node.value AS {decimal_type}), {_get_keyword('multipleOf', decimal_type)})"
    remainder = f"coalesce({decimal_remainder}, try_mod({_NODE_AS_NUMBER}, {divisor}))"

    def out_of_bounds(json_type: str, value: str, min_key: str, max_key: str) -> str:
        return f"kind = '{json_type}' AND ({_get_keyword(min_key, 'double')} > {value} OR {_get_keyword(max_key, 'double')} < {value})"

    message = case_when(
        [
            ("NOT try_cast(node.rules AS boolean)", "'not allowed'"),
            (
                f"NOT arrays_overlap({allowed_types}, array(kind, IF({is_integer}, 'integer', kind)))",
                "'wrong type'",
            ),
            (
                f"NOT array_contains({enum_values}, to_json(node.value))",
                "'not among the choices'",
            ),
            (
                f"to_json({_get_keyword('const')}) != to_json(node.value)",
                "'not among the choices'",
            ),
            (
                out_of_bounds("number", _NODE_AS_NUMBER, "minimum", "maximum"),
                "'out of range'",
            ),
            (
                f"kind = 'number' AND ({exclusive_min} >= {_NODE_AS_NUMBER} OR {exclusive_max} <= {_NODE_AS_NUMBER})",
                "'out of range'",
            ),
            (
                f"kind = 'number' AND {divisor} > 0 AND {remainder} != 0",
                "'not a multiple'",
            ),
            (
                f"kind = 'string' AND NOT {_matches_pattern('CAST(node.value AS string)', _PATTERN)}",
                "'fits no pattern'",
            ),
            (
                out_of_bounds(
                    "string",
                    "length(CAST(node.value AS string))",
                    "minLength",
                    "maxLength",
                ),
                "'wrong length'",
            ),
            (
                out_of_bounds(
                    "array", f"array_size({_NODE_AS_ARRAY})", "minItems", "maxItems"
                ),
                "'wrong length'",
            ),
            (
                out_of_bounds(
                    "object",
                    f"size({_NODE_AS_OBJECT})",
                    "minProperties",
                    "maxProperties",
                ),
                "'wrong length'",
            ),
            (
                f"kind = 'array' AND {_get_keyword('uniqueItems', 'boolean')} IS TRUE AND {has_duplicates}",
                "'repeated item'",
            ),
        ]
    )
    missing_fields = f"array_except({_get_keyword('required', 'array<string>')}, map_keys({_NODE_AS_OBJECT}))"
    missing_messages = f"transform({missing_fields}, field -> concat(node.path, '.', field, ': missing'))"
    messages = f"array_prepend(coalesce({missing_messages}, array()), concat(node.path, ': ', {_let('kind', _NODE_JSON_TYPE, message)}))"
    errors = f"transform(array_compact({messages}), text -> named_struct('trail', node.trail, 'text', text))"
    placeholders = _flat_map_combinators(
        f"array(named_struct('trail', {_extend_trail('-1')}, 'text', string(NULL)))"
    )
    return f"concat({errors}, {placeholders}, {_unsupported_rule_errors()})"


def _copy_node(rules: str, **changes: str) -> str:
    """Copy `node` with the subschema `rules` and any field overrides in `changes`."""
    fields = {
        "path": "node.path",
        "value": "node.value",
        "rules": rules,
        "seen": "node.seen",
        "trail": "node.trail",
    }
    return f"named_struct({', '.join(f'{quoted(name)}, {value}' for name, value in (fields | changes).items())})"


def _children(root_schema: str) -> str:
    """Expand the `node` at the current `level` and `place` into its fields, items, combinator branches and `$ref`."""
    empty_refs = "CAST(array() AS array<string>)"
    field_overrides = {"path": "concat(node.path, '.', field.key)", "seen": empty_refs}
    pattern_matches = f"filter(map_entries({_get_keyword('patternProperties', _OBJECT)}), by -> {_matches_pattern('field.key', 'by.key')})"
    matched_schemas = f"array_compact(array_append(coalesce({pattern_matches}.value, array()), try_element_at(properties, field.key)))"
    field_schemas = _let(
        "named",
        matched_schemas,
        f"IF(size(named) > 0, named, array({_get_keyword('additionalProperties')}))",
    )
    name_node = _copy_node(
        _get_keyword("propertyNames"),
        value="CAST(field.key AS variant)",
        **field_overrides,
    )
    field_nodes = f"array_append(transform({field_schemas}, own -> {_copy_node('own', value='field.value', **field_overrides)}), {name_node})"
    item_schema = f"coalesce(get({_get_keyword('prefixItems', _ARRAY)}, at), {_get_keyword('items')})"
    item_node = _copy_node(
        item_schema,
        path="concat(node.path, '[', at, ']')",
        value="item",
        seen=empty_refs,
    )
    unvisited_refs = f"filter(array({_get_keyword('$ref', 'string')}), ref -> NOT array_contains(node.seen, ref))"
    unescaped_key = "replace(replace(key, '~1', '/'), '~0', '~')"
    member = f"""coalesce(
        try_element_at(try_cast(rules AS {_OBJECT}), {unescaped_key}), get(try_cast(rules AS {_ARRAY}), try_cast(key AS int)))"""
    ref_target = f"aggregate(slice(split(ref, '/'), 2, length(ref)), {root_schema}, (rules, key) -> {member})"
    ref_target = (
        f"coalesce(IF(ref = '#' OR ref LIKE '#/%', {ref_target}, NULL), {_NULL_SCHEMA})"
    )
    all_field_nodes = (
        f"flatten(transform(map_entries({_NODE_AS_OBJECT}), field -> {field_nodes}))"
    )
    child_groups = (
        _let("properties", _get_keyword("properties", _OBJECT), all_field_nodes),
        f"transform({_NODE_AS_ARRAY}, (item, at) -> {item_node})",
        f"transform({_get_keyword('allOf', _ARRAY)}, part -> {_copy_node('part')})",
        _flat_map_combinators(
            f"transform(choice.options, (option, at) -> {_copy_node('option', trail=_extend_trail('at'))})"
        ),
        f"transform({unvisited_refs}, ref -> {_copy_node(ref_target, seen='array_append(node.seen, ref)')})",
    )
    return f"flatten(array_compact(array({', '.join(child_groups)})))"


def _resolve_combinators(errors: str) -> str:
    """Resolve combinators innermost first, emitting one error for each with the wrong number of matching branches."""
    n_failed_branches = "size(filter(failed, other -> other[0].id - other[0].place = trail[0].id + 1)) - 1"
    reason = case_when(
        [
            ("trail[0].keyword = 'not'", "IF(fitting > 0, 'not allowed', NULL)"),
            ("fitting = 0", "'fits no alternative'"),
            (
                "fitting > 1 AND trail[0].keyword = 'oneOf'",
                "'fits several alternatives'",
            ),
        ]
    )
    message = f"trail[0].path || ': ' || {_let('fitting', f'trail[0].options - ({n_failed_branches})', reason)}"
    error = f"named_struct('trail', slice(trail, 2, depth), 'text', {message})"
    placeholders = "filter(failed, trail -> trail[0].place < 0)"
    resolved_errors = _let(
        "failed",
        "array_distinct(filter(open, fault -> size(fault.trail) = depth).trail)",
        f"filter(transform({placeholders}, trail -> {error}), own -> own.text IS NOT NULL)",
    )
    max_depth = (
        f"aggregate({errors}, 0, (most, fault) -> greatest(most, size(fault.trail)))"
    )
    return f"""aggregate(array_remove(sequence({max_depth}, 0), 0), {errors},
        (open, depth) -> concat(filter(open, fault -> size(fault.trail) < depth), {resolved_errors}))"""


def parse_schema(schema_json: str) -> str:
    """Build SQL that parses a JSON Schema string for `validation_errors`. A null schema accepts any value."""
    rules = f"IF({schema_json} IS NULL, NULL, coalesce(try_parse_json({schema_json}), {_NULL_SCHEMA}))"
    return f"""named_struct('rules', {rules}, 'depth', coalesce(regexp_count({schema_json}, {_NESTING_KEYWORD_PATTERN}), 0),
        'may_recur', contains({schema_json}, '"$ref"'))"""


def validation_errors(value: str, schema: str) -> str:
    """Build SQL that validates a variant against a `parse_schema` result and returns the sorted error messages.

    Messages look like `$.limit: out of range`. The value is traversed breadth-first, as deep as the schema applies.
    A combinator branch is pruned at its first error.
    """
    root = f"CAST(array(('$', {value}, {schema}.rules, array(), array())) AS {_NODES_TYPE})"
    max_levels = f"({schema}.depth + 1) * IF({schema}.may_recur, regexp_count(to_json({value}), '[{{\\\\[]') + 1, 1)"
    should_visit = "child.rules IS NOT NULL AND arrays_overlap(child.trail.id, given_up) IS NOT TRUE"
    children = _let(
        "given_up",
        "transform(faults, fault -> get(fault.trail, 0).id)",
        f"filter(flatten(transform(walk.nodes, (node, place) -> {_children(f'{schema}.rules')})), child -> {should_visit})",
    )
    next_state = _let(
        "faults",
        f"concat(walk.faults, flatten(transform(walk.nodes, (node, place) -> {_node_errors()})))",
        f"named_struct('nodes', {children}, 'faults', faults)",
    )
    return f"""aggregate(
        sequence(1, coalesce({max_levels}, 1)), named_struct('nodes', {root}, 'faults', CAST(array() AS {_ERRORS_TYPE})),
        (walk, level) -> IF(size(walk.nodes) = 0, walk, {next_state}),
        walk -> array_distinct(sort_array({_resolve_combinators('walk.faults')}.text)))"""
