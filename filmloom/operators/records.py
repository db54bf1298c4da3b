"""Semi-structured JSON records: parsing, reshaping and counting key usage.

Records can be parsed in two ways. `parse_selected_keys` decodes only the requested keys and skips
the rest, which is about twice as fast. `parse_records` keeps every key in a map. Both preserve key
names exactly and store values as variants; see `filmloom.functions.json_values`.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    from_json,
    get,
    lit,
    map_concat,
    map_filter,
    map_from_arrays,
    posexplode_outer,
    raise_error,
    size,
    to_json,
    to_variant_object,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

from filmloom.functions.json_values import has_non_null_value
from filmloom.functions.reuse import built_once
from filmloom.operators.shaping import explode_rows, with_columns_evaluated_once
from filmloom.workspace import checkpoint

RECORD_TYPE = "map<string,variant>"

ValueGetter = Callable[[str], Column]
Synonyms = Mapping[str, Sequence[str]]

# Raise the parser's default size limits, which would treat large but valid JSON as malformed.
UNLIMITED_JSON_OPTIONS = dict.fromkeys(
    ("maxStringLen", "maxNumLen", "maxNestingDepth"), str(2**31 - 1)
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
    **UNLIMITED_JSON_OPTIONS,
}
# The only limit in Spark's JSON parser that is not configurable.
MAX_KEY_CHARACTERS = 50_000
_SENTINEL_TOKEN = uuid.uuid4().hex


def _sentinel_value(data_type: DataType) -> object:
    """Build a sentinel of the given type from a random token that won't occur in the input."""
    if isinstance(data_type, StructType):
        return {data_type[0].name: _sentinel_value(data_type[0].dataType)}
    return (
        [_sentinel_value(data_type.elementType)]
        if isinstance(data_type, ArrayType)
        else _SENTINEL_TOKEN
    )


def parse_json(
    df: DataFrame, source_col: str, data_type: DataType, into: str
) -> DataFrame:
    """Parse `source_col` into column `into`; null unless it is one complete value of `data_type`.

    Spark stops reading after the first JSON value and returns partial results for malformed ones.
    The text is therefore wrapped in an envelope with a trailing sentinel, which parses as the next
    element only if the input is complete and has no trailing content. Duplicate keys keep their
    last value; this requires a config setting that remains set on the session. A key that exceeds
    the parser's length limit fails the job.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    schema = (
        StructType().add("content", ArrayType(data_type)).add("malformed", StringType())
    )
    sentinel = json.dumps(
        _sentinel_value(data_type), separators=(",", ":"), ensure_ascii=False
    )
    envelope = concat(lit('{"content":['), source_col, lit(f",{sentinel}]}}"))
    parsed_df = with_columns_evaluated_once(
        df, **{into: from_json(envelope, schema, _STRICT_JSON_OPTIONS)}
    )
    content = col(f"{into}.content")
    malformed = col(f"{into}.malformed")
    is_valid = malformed.isNull() & (to_json(get(content, 1)) == sentinel)
    key_too_long = malformed.rlike(
        rf'[{{,]\s*+"[^"]{{{MAX_KEY_CHARACTERS + 1},}}+"\s*:'
    )
    length_error = raise_error(
        f"a JSON key has more than {MAX_KEY_CHARACTERS} characters"
    )
    return parsed_df.withColumn(
        into, when(is_valid, get(content, 0)).when(key_too_long, length_error)
    )


def column_name(key: str) -> str:
    """Return a sanitized column name for `key`, unique even among keys differing only in case."""
    slug = "_".join(re.findall("[a-z0-9]+", key.lower()))
    digest = hashlib.blake2b(key.encode(), digest_size=6).hexdigest()
    return f"{slug[:40]}_{digest}"


def struct_of(names: Iterable[str], data_type: DataType) -> StructType:
    """Build a struct whose fields share one type. JSON keys match field names case-sensitively."""
    return StructType([StructField(name, data_type) for name in names])


def parse_selected_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Parse only `keys` from `json_text` into a `record` struct, null for malformed JSON."""
    keys = list(dict.fromkeys(keys))
    parsed_df = parse_json(df, "json_text", struct_of(keys, VariantType()), "record")
    sanitized_schema = struct_of(map(column_name, keys), VariantType())
    return with_columns_evaluated_once(
        parsed_df, record=col("record").cast(sanitized_schema)
    )


@built_once
def picked(key: str) -> Column:
    """Return the value of `key` in a record parsed by `parse_selected_keys`."""
    return col(f"record.{column_name(key)}")


def explode_non_null_values(
    records: DataFrame, keys: Iterable[str], *keep_cols: str | Column
) -> DataFrame:
    """Return one row per selected key with a non-null value: `keep_cols`, `field` and `value`."""
    values_df = records.select(
        *keep_cols, explode_rows({"field": key, "value": picked(key)} for key in keys)
    )
    return values_df.where(has_non_null_value(col("value")))


def parse_records(df: DataFrame) -> DataFrame:
    """Parse every key from `json_text` into a `record` map, null for malformed JSON."""
    parsed_df = parse_json(df, "json_text", VariantType(), "record")
    return with_columns_evaluated_once(
        parsed_df, record=col("record").try_cast(RECORD_TYPE)
    )


@built_once
def entry(key: str) -> Column:
    """Return the value of `key` in a record parsed by `parse_records`."""
    return col("record")[key]


def explode_entries(records: DataFrame, *keep_cols: str | Column) -> DataFrame:
    """Explode each parsed record into one row per key: `keep_cols`, `field` and `value`."""
    selected_df = records.select(*keep_cols, "record")
    return selected_df.select("*", explode("record").alias("field", "value")).drop(
        "record"
    )


def first_present(get_value: ValueGetter, keys: Sequence[str]) -> Column:
    """Return the value of the first of `keys` present in the record, even if it is JSON null."""
    return coalesce(*map(get_value, keys))


def present_entries(get_value: ValueGetter, keys: Sequence[str]) -> Column:
    """Return an array of (`key`, `value`) structs for the `keys` present, in the given order."""
    values = array(*map(get_value, keys))
    entries = arrays_zip(lit(list(keys)).alias("key"), values.alias("value"))
    return F.filter(entries, lambda pair: pair["value"].isNotNull())


def put_entries(
    records: DataFrame, entries: Mapping[str, Column], remove: Iterable[str] = ()
) -> DataFrame:
    """Upsert `entries` into each parsed record and drop the keys in `remove`.

    A key set to SQL null is omitted from the record.
    """
    keys_to_drop = sorted({*entries, *remove})
    retained_entries = map_filter("record", lambda key, _: ~key.isin(keys_to_drop))
    updates = map_from_arrays(lit(list(entries)), array(*entries.values()))
    non_null_updates = map_filter(updates, lambda _, value: value.isNotNull())
    return with_columns_evaluated_once(
        records, record=map_concat(retained_entries, non_null_updates)
    )


def merge_synonyms(records: DataFrame, synonyms: Synonyms) -> DataFrame:
    """Set each target key to the value of its first present source key, and drop the sources."""
    merged = {
        target: first_present(entry, [*sources, target])
        for target, sources in synonyms.items()
    }
    return put_entries(
        records, merged, (key for keys in synonyms.values() for key in keys)
    )


def nest_keys(records: DataFrame, keys: Sequence[str], into: str) -> DataFrame:
    """Move any of `keys` present in a record into a nested object under the key `into`."""
    to_nest = map_filter("record", lambda key, _: key.isin(*keys))
    nested = when(size(to_nest) > 0, to_variant_object(to_nest)).otherwise(entry(into))
    return put_entries(records, {into: nested}, keys)


def select_keys(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep only `keys` in each parsed record."""
    return records.withColumn(
        "record", map_filter("record", lambda key, _: key.isin(*keys))
    )


def count_key_usage(records: DataFrame) -> tuple[DataFrame, int]:
    """Count non-null values per key (`field`, `n_filled`) and total valid records in one pass."""
    valid_df = records.where("record IS NOT NULL")
    entries_df = valid_df.select(
        posexplode_outer("record").alias("place", "field", "value")
    )
    is_first_entry = coalesce("place", lit(0)) == 0
    usage_df = checkpoint(
        entries_df.groupBy("field").agg(
            count_if(has_non_null_value(col("value"))).alias("n_filled"),
            count_if(is_first_entry).alias("n_opened"),
        )
    )
    n_records = usage_df.agg(F.sum("n_opened")).first()[0] or 0
    return usage_df.where("field IS NOT NULL").drop("n_opened"), n_records
