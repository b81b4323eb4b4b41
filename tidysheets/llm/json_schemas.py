"""Validate arbitrarily nested JSON values against JSON Schemas, entirely in the JVM.

The schemas are flattened into a single list of rules, which reference their property and item rules by index. A value
is traversed breadth-first, pairing each node with its rule, and violations are then propagated bottom-up. The size of
the expression tree is therefore independent of the number and depth of the schemas.
"""

import json
from collections.abc import Mapping
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidysheets.llm.canonical_json import canonical_text, once

# Maps each JSON Schema type to the corresponding Spark variant type names.
JSON_TYPES = {
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "array": ["ARRAY"],
    "object": ["OBJECT"],
    "null": ["VOID"],
}

# Keywords that are copied into a rule unchanged, with their Spark SQL types.
SCALAR_KEYWORDS = {
    "minimum": "double",
    "maximum": "double",
    "exclusiveMinimum": "double",
    "exclusiveMaximum": "double",
    "minLength": "bigint",
    "maxLength": "bigint",
    "pattern": "string",
    "minItems": "bigint",
    "maxItems": "bigint",
    "uniqueItems": "boolean",
    "minProperties": "bigint",
    "maxProperties": "bigint",
    "multipleOf": "decimal(38, 18)",
    "required": "array<string>",
}

# JSON Schema validation keywords that are not implemented. A schema that uses any of them is rejected.
UNSUPPORTED_KEYWORDS = frozenset(
    "$dynamicRef $recursiveRef additionalItems contains dependencies dependentRequired dependentSchemas if "
    "patternProperties prefixItems propertyNames unevaluatedItems unevaluatedProperties".split()
)

# `also` lists additional rules for the same value. For a combinator (`anyOf`, `oneOf`, `not`), the number of those
# rules that fail must be between `least_broken` and `most_broken`, inclusive.
RULE_SCHEMA = (
    "struct<types array<string>, enum array<string>, closed boolean, properties map<string, int>, others int, "
    "items int, also array<int>, least_broken int, most_broken int, "
    f"{', '.join(f'{keyword} {sql_type}' for keyword, sql_type in SCALAR_KEYWORDS.items())}>"
)

VIOLATION_FLAGS = ("missing", "unexpected", "invalid")

# Captures the string value of a `$ref` key in compact JSON. It cannot match inside a string, where quotes are escaped.
REF_PATTERN = r'[{,]"\$ref":("[^"\\]*+(?:\\.[^"\\]*+)*+")'


def find_violations(value: Column, name: Column, schemas: Mapping[str, dict]) -> Column:
    """Validate a variant against the schema `name` and return a struct of `missing`, `unexpected` and `invalid` flags.

    `missing` reports violations of `required`, and `unexpected` those of `additionalProperties: false`. `invalid`
    covers `type`, `enum`, `const`, `pattern`, `uniqueItems`, numeric, length and count bounds, the combinators `anyOf`,
    `oneOf` and `not`, and `multipleOf`, which always fails for numbers with over 20 integer or 18 fractional digits.
    Validation recurses into `properties`, `items`, `allOf`, `additionalProperties` subschemas and local `$ref`s.
    Schemas with a circular or external `$ref`, or any of the `UNSUPPORTED_KEYWORDS`, raise `ValueError`. Annotations
    such as `format` are ignored. Numbers are compared by value if they come from `with_exact_numbers`.

    A reference nested in the value is an unresolved placeholder and always passes. A value that contains one never
    fails a combinator by matching too many branches. A null value or an unknown schema name produces no violations.
    """
    rules: list[dict] = []
    root_indices = {
        schema_name: _add_rule(rules, schema, schema)
        for schema_name, schema in schemas.items()
    }
    rule_table = F.from_json(F.lit(json.dumps(rules)), f"array<{RULE_SCHEMA}>")
    root_index = F.try_element_at(
        F.from_json(F.lit(json.dumps(root_indices)), "map<string, int>"), name
    )

    def resolve_node(part: Column) -> Column:
        return F.struct(
            part["value"].alias("value"),
            part["parent"].alias("parent"),
            F.get(rule_table, part["rule"]).alias("rule"),
            _type_name(part["value"]).alias("type"),
            F.map_entries(part["value"].try_cast("map<string, variant>")).alias(
                "members"
            ),
            part["value"].try_cast("array<variant>").alias("items"),
        )

    def append_next_level(levels: Column, _: Column) -> Column:
        children = F.flatten(F.transform(F.element_at(levels, -1), _child_nodes))
        return F.concat(levels, F.array(F.transform(children, resolve_node)))

    def summarise_failures(failures: Column) -> Column:
        return F.struct(
            *(
                F.array_contains(failures[flag], True).alias(flag)
                for flag in VIOLATION_FLAGS
            )
        )

    def validate_levels(levels: Column) -> Column:
        empty_failures = F.transform(F.slice(levels[0], 1, 0), _validate_node)
        return F.aggregate(
            F.reverse(levels), empty_failures, _propagate_failures, summarise_failures
        )

    roots = F.array(_make_node(value, root_index, F.lit(0)))
    roots = F.filter(
        roots, lambda part: part["value"].isNotNull() & part["rule"].isNotNull()
    )
    max_depth = max((rule["depth"] for rule in rules), default=0)
    return F.aggregate(
        F.array_repeat(F.lit(0), max_depth),
        F.array(F.transform(roots, resolve_node)),
        append_next_level,
        validate_levels,
    )


def extract_references(value: Column) -> Column:
    """Return the distinct ids of `{"$ref": "<id>"}` references at any depth in a variant; empty for a null value."""
    quoted_ids = F.regexp_extract_all(
        F.coalesce(F.to_json(value), F.lit("")), F.lit(REF_PATTERN), 1
    )
    return F.transform(
        F.array_distinct(quoted_ids),
        lambda quoted_id: F.parse_json(quoted_id).cast("string"),
    )


def _add_rule(
    rules: list[dict],
    schema: dict | bool,
    root_schema: dict,
    depth: int = 0,
    ref_stack: tuple = (),
) -> int:
    """Compile a schema and its subschemas, append them to `rules`, and return the index of the schema's own rule.

    `$ref` pointers are resolved against `root_schema`. `ref_stack` holds those followed so far, for cycle detection.
    """

    def add_subschema(part: dict | bool, depth_offset: int = 1) -> int:
        return _add_rule(rules, part, root_schema, depth + depth_offset, ref_stack)

    if isinstance(schema, bool):
        schema = {} if schema else {"type": []}
    if unsupported := (
        ["a list under items"]
        if isinstance(schema, list)
        else UNSUPPORTED_KEYWORDS & schema.keys()
    ):
        raise ValueError(
            f"A schema with {', '.join(sorted(unsupported))} cannot be checked"
        )
    subrules = [add_subschema(part) for part in schema.get("allOf", [])]
    if (pointer := schema.get("$ref")) is not None:
        if pointer in ref_stack or not pointer.startswith("#/"):
            raise ValueError(
                f"$ref {pointer!r} leads back to itself or out of its schema"
            )
        subrules.append(
            _add_rule(
                rules,
                _resolve_pointer(root_schema, pointer),
                root_schema,
                depth + 1,
                (*ref_stack, pointer),
            )
        )
    for keyword in filter(schema.__contains__, ("anyOf", "oneOf", "not")):
        branches = [
            add_subschema(branch, 2)
            for branch in ([schema["not"]] if keyword == "not" else schema[keyword])
        ]
        max_failures = 1 if keyword == "not" else len(branches) - 1
        min_failures = 0 if keyword == "anyOf" else max_failures
        rules.append(
            {
                "depth": depth + 1,
                "also": branches,
                "least_broken": min_failures,
                "most_broken": max_failures,
            }
        )
        subrules.append(len(rules) - 1)

    types = schema.get("type", list(JSON_TYPES))
    additional_properties = schema.get("additionalProperties", True)
    enum_values = [schema["const"]] if "const" in schema else schema.get("enum")
    rule = {
        keyword: schema[keyword] for keyword in SCALAR_KEYWORDS if keyword in schema
    } | {
        "depth": depth,
        "types": [
            name
            for json_type in ([types] if isinstance(types, str) else types)
            for name in JSON_TYPES[json_type]
        ],
        "enum": None if enum_values is None else list(map(canonical_text, enum_values)),
        "closed": additional_properties is False,
        "properties": {
            key: add_subschema(part)
            for key, part in schema.get("properties", {}).items()
        },
        "others": (
            add_subschema(additional_properties)
            if isinstance(additional_properties, dict)
            else None
        ),
        "items": add_subschema(schema["items"]) if "items" in schema else None,
        "also": subrules,
    }
    rules.append(rule)
    return len(rules) - 1


def _resolve_pointer(schema: dict, pointer: str) -> dict | bool:
    """Return the subschema referenced by a JSON Pointer such as `#/$defs/Address`."""
    for token in unquote(pointer).split("/")[1:]:
        schema = schema[
            (
                int(token)
                if isinstance(schema, list)
                else token.replace("~1", "/").replace("~0", "~")
            )
        ]
    return schema


def _make_node(value: Column, rule_index: Column, parent_index: Column) -> Column:
    return F.struct(
        value.alias("value"), rule_index.alias("rule"), parent_index.alias("parent")
    )


def _child_nodes(part: Column, position: Column) -> Column:
    """Return a child node for each non-reference property or item that has a rule, plus one for each `also` rule."""
    rule = part["rule"]

    def make_property_node(entry: Column) -> Column:
        rule_index = F.coalesce(
            F.try_element_at(rule["properties"], entry["key"]), rule["others"]
        )
        return _make_node(entry["value"], rule_index, position)

    item_nodes = F.transform(
        part["items"], lambda item: _make_node(item, rule["items"], position)
    )
    children = F.coalesce(
        F.transform(part["members"], make_property_node), item_nodes, F.array()
    )
    to_validate = F.filter(
        children,
        lambda child: child["rule"].isNotNull() & ~_is_reference(child["value"]),
    )
    return F.concat(
        to_validate,
        F.transform(
            rule["also"], lambda index: _make_node(part["value"], index, position)
        ),
    )


def _validate_node(part: Column, position: Column) -> Column:
    """Return a node's own violation flags and the fields needed to merge failures from up to `n_inner` children."""
    rule = part["rule"]
    n_children = F.coalesce(
        F.array_size(part["members"]), F.array_size(part["items"]), F.lit(0)
    )
    violations = dict(
        zip(
            VIOLATION_FLAGS,
            (_has_missing_property(part), _has_extra_property(part), _is_invalid(part)),
        )
    )
    enforce_min = (rule["least_broken"] > 0) & (
        F.array_size(extract_references(part["value"])) == 0
    )
    return F.struct(
        position.alias("owner"),
        F.lit(False).alias("is_inner"),
        part["parent"].alias("parent"),
        (n_children + F.array_size(rule["also"])).alias("n_inner"),
        F.when(
            rule["most_broken"].isNotNull(),
            F.when(enforce_min, rule["least_broken"]).otherwise(0),
        ).alias("least"),
        rule["most_broken"].alias("most"),
        *(column.eqNullSafe(True).alias(flag) for flag, column in violations.items()),
    )


def _propagate_failures(failures: Column, level: Column) -> Column:
    """Return the failing nodes in `level`, given the child level's `failures`. `owner` holds each failure's parent.

    Sorting places each node directly before its children's failures, which avoids scanning the whole array per node.
    """

    def collect_failing_nodes(entries: Column) -> Column:
        def attach_child_failures(entry: Column, position: Column) -> Column:
            candidates = F.slice(entries, position + 2, entry["n_inner"])
            child_failures = F.filter(
                candidates, lambda candidate: candidate["owner"] == entry["owner"]
            )
            return F.when(
                ~entry["is_inner"], entry.withField("failures", child_failures)
            )

        merged = F.transform(
            F.array_compact(F.transform(entries, attach_child_failures)),
            _merge_child_failures,
        )
        return F.filter(
            merged,
            lambda entry: entry["missing"] | entry["unexpected"] | entry["invalid"],
        )

    return once(
        F.sort_array(F.concat(F.transform(level, _validate_node), failures)),
        collect_failing_nodes,
    )


def _merge_child_failures(entry: Column) -> Column:
    """Merge the flags of a node's child `failures` into its own. A combinator only checks how many children failed."""
    failures = entry["failures"]
    is_combinator = entry["most"].isNotNull()
    flags = {
        flag: entry[flag] | (~is_combinator & F.array_contains(failures[flag], True))
        for flag in VIOLATION_FLAGS
    }
    flags["invalid"] |= is_combinator & ~F.array_size(failures).between(
        entry["least"], entry["most"]
    )
    for field, column in (
        {"owner": entry["parent"], "is_inner": F.lit(True)} | flags
    ).items():
        entry = entry.withField(field, column)
    return entry.dropFields("failures")


def _type_name(value: Column) -> Column:
    """Return the variant's Spark type name as listed in `JSON_TYPES`. Decimals with scale 0 count as integers."""
    name = F.regexp_replace(
        F.coalesce(F.schema_of_variant(value), F.lit("VOID")),
        r"^DECIMAL\([0-9]+,0\)$",
        "BIGINT",
    )
    return F.regexp_extract(name, "^[A-Z]+", 0)


def _is_reference(value: Column) -> Column:
    return F.schema_of_variant(
        F.try_variant_get(value, "$['$ref']", "variant")
    ).eqNullSafe("STRING")


def _has_missing_property(part: Column) -> Column:
    return (
        F.array_size(F.array_except(part["rule"]["required"], part["members"]["key"]))
        > 0
    )


def _has_extra_property(part: Column) -> Column:
    undeclared_keys = F.array_except(
        part["members"]["key"], F.map_keys(part["rule"]["properties"])
    )
    return part["rule"]["closed"] & (F.array_size(undeclared_keys) > 0)


def _is_invalid(part: Column) -> Column:
    """Check a node's type, enum and value constraints. Type-specific constraints evaluate to null for other types."""
    value, rule = part["value"], part["rule"]
    number = F.when(part["type"].isin(JSON_TYPES["number"]), value.try_cast("double"))
    text = F.when(part["type"].isin(JSON_TYPES["string"]), value.try_cast("string"))
    decimal = F.when(
        ~F.to_json(value).rlike(r"\.[0-9]{19}"),
        value.try_cast(SCALAR_KEYWORDS["multipleOf"]),
    )
    distinct_items = F.array_distinct(
        F.transform(part["items"], lambda item: F.to_json(item))
    )
    return (
        ~F.array_contains(rule["types"], part["type"])
        | ~F.array_contains(rule["enum"], F.coalesce(F.to_json(value), F.lit("null")))
        | (rule["minimum"] > number)
        | (rule["maximum"] < number)
        | (rule["exclusiveMinimum"] >= number)
        | (rule["exclusiveMaximum"] <= number)
        | (rule["minLength"] > F.length(text))
        | (rule["maxLength"] < F.length(text))
        | ~F.regexp_like(text, rule["pattern"])
        | (rule["minItems"] > F.array_size(part["items"]))
        | (rule["maxItems"] < F.array_size(part["items"]))
        | F.when(
            rule["uniqueItems"],
            F.array_size(distinct_items) < F.array_size(part["items"]),
        )
        | (rule["minProperties"] > F.array_size(part["members"]))
        | (rule["maxProperties"] < F.array_size(part["members"]))
        | F.when(
            (rule["multipleOf"] > 0) & number.isNotNull(),
            ~(decimal % rule["multipleOf"]).eqNullSafe(0),
        )
    )
