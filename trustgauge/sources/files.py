"""Readers for manually maintained files: metric and inventory definitions, status sheets and checklists."""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    format_string,
    input_file_name,
    lit,
    lower,
    map_keys,
    pandas_udf,
    regexp_extract,
    when,
    xxhash64,
)

from trustgauge.functions.columns import pushdown_barrier
from trustgauge.functions.json_text import (
    extract_json_elements_by_key,
    json_type,
    parse_object_as_map,
)
from trustgauge.functions.text import strip_bom

DEFINITION_KINDS = ("metrics", "datasets")


def _read_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each file as (file_path, content). Spark's scan skips empty files, so they are added from its listing."""
    binary_df = spark.read.load(list(paths), format="binaryFile")
    non_empty_df = binary_df.select(
        input_file_name().alias("file_path"), col("content").cast("string")
    )
    paths_df = spark.createDataFrame(
        pa.table({"file_path": pa.array(binary_df.inputFiles(), pa.string())})
    )
    return non_empty_df.unionByName(
        paths_df.join(non_empty_df, "file_path", "left_anti").withColumn(
            "content", lit("")
        )
    )


def read_files(spark: SparkSession, kind: str, paths: Sequence[str]) -> DataFrame:
    """Read files or directories into the source_files schema, inferring each file's format from its extension."""
    extension = lower(regexp_extract("file_path", r"\.([^./]+)\z", 1))
    return _read_whole_files(spark, paths).select(
        xxhash64("file_path").alias("file_id"),
        lit(kind).alias("kind"),
        when(extension == "yml", "yaml").otherwise(extension).alias("file_format"),
        "file_path",
        strip_bom("content").alias("file_text"),
    )


def _convert_yaml_to_json(files_df: DataFrame) -> DataFrame:
    """Convert `file_text` from YAML to JSON on the executors. Invalid YAML becomes null and empty YAML becomes {}.

    The UDF is nested so that it is serialized by value and executors need only PyYAML, not this package.
    """

    @pandas_udf("string")
    def yaml_to_json_udf(texts: pd.Series) -> pd.Series:
        import json
        import math

        import yaml

        loader = getattr(yaml, "CSafeLoader", yaml.SafeLoader)

        def to_serializable(value):
            if isinstance(value, dict):
                return {
                    to_serializable(key): to_serializable(member)
                    for key, member in value.items()
                }
            if isinstance(value, list):
                return [to_serializable(element) for element in value]
            is_finite_float = isinstance(value, float) and math.isfinite(value)
            return (
                value
                if is_finite_float or value is None or isinstance(value, (str, int))
                else str(value)
            )

        def convert_document(text):
            try:
                document = yaml.load(text, loader)
                return json.dumps({} if document is None else to_serializable(document))
            except Exception:
                # PyYAML constructors can raise arbitrary built-in exceptions for an invalid tag or date.
                return None

        return texts.map(convert_document)

    return files_df.withColumn("file_text", yaml_to_json_udf("file_text"))


def parse_definition_files(files_df: DataFrame) -> DataFrame:
    """Parse the metric and inventory files into (file_id, file_path, kind, problem, payloads).

    `payloads` contains, as JSON strings, the elements of the list whose key matches the file's `kind`. It is empty
    if that key is missing. JSON files keep every element, while YAML files keep only mappings. Invalid files have
    a non-null `problem` and no payloads.
    """
    kind = col("kind")
    file_format = col("file_format")
    definitions_df = files_df.where(kind.isin(*DEFINITION_KINDS))
    documents_df = definitions_df.where(file_format != "yaml").unionByName(
        _convert_yaml_to_json(definitions_df.where(file_format == "yaml"))
    )

    is_supported_format = file_format.isin("json", "yaml")
    document_type = col("document_type")
    elements = coalesce(
        *[
            when(kind == key, extract_json_elements_by_key("file_text", key))
            for key in DEFINITION_KINDS
        ]
    )
    has_non_list_value = col("listed").isNull() & array_contains(
        map_keys(parse_object_as_map("file_text")), kind
    )
    rejection_reason = (
        when(~is_supported_format, "the format is neither json nor yaml")
        .when(document_type.isNull(), format_string("not valid %s", file_format))
        .when(document_type != "object", "the document is not a mapping")
        .when(has_non_list_value, format_string("the key %s holds no list", kind))
    )
    payloads = coalesce(
        F.filter("listed", lambda item: (file_format == "json") | item.startswith("{")),
        array(),
    )
    return (
        documents_df.withColumn(
            "document_type",
            pushdown_barrier(when(is_supported_format, json_type("file_text"))),
        )
        .withColumn(
            "listed", pushdown_barrier(when(document_type == "object", elements))
        )
        .select(
            "file_id",
            "file_path",
            "kind",
            rejection_reason.alias("problem"),
            payloads.alias("payloads"),
        )
    )


def rejected_files(parsed_df: DataFrame) -> DataFrame:
    """Return the files rejected by `parse_definition_files`, with the reason for each."""
    rejection_reason = col("problem")
    return parsed_df.where(rejection_reason.isNotNull()).select(
        "file_id", "file_path", "kind", rejection_reason.alias("reason")
    )
