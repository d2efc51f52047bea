"""Model URIs: ``models:/NAME/VERSION``, ``models:/NAME/STAGE`` and ``runs:/RUN_ID/PATH``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from modelyard.functions.parsing import is_full_match
from modelyard.operators.duplicates import keep_last

_URI_COLUMNS = ["kind", "owner", "selector"]


def run_model_uri() -> Column:
    """Build the ``runs:/`` URI of a run's model."""
    return F.concat(F.lit("runs:/"), "run_id", F.lit("/"), "model_path")


def _parse_model_uri(uri: Column) -> dict[str, Column]:
    kind = (
        F.when(is_full_match(uri, "models:/[^/]+/[0-9]+"), "version")
        .when(is_full_match(uri, "models:/[^/]+/[^/]+"), "stage")
        .when(is_full_match(uri, "runs:/[^/]+/[^/]+"), "run")
        .otherwise("invalid")
    )
    owner, selector = (F.get(F.split(uri, "/"), position) for position in (1, 2))
    version = selector.try_cast("long").cast("string")
    return {
        "kind": kind,
        "owner": F.when(kind == "invalid", uri).otherwise(owner),
        "selector": F.when(kind == "version", version).otherwise(selector),
    }


def _build_uri_lookup(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Build a lookup table from each resolvable URI to its ``model_version`` and ``run_id``."""

    def build_entries(
        df: DataFrame, kind: str, owner_col: str, selector_col: str
    ) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"),
            F.col(owner_col).alias("owner"),
            F.col(selector_col).cast("string").alias("selector"),
            F.lit(True).alias("resolved"),
            "model_name",
            "model_version",
            "run_id",
        )

    versions = versions.select("model_name", "stage", "model_version", "run_id")
    latest_by_stage = keep_last(versions, ["model_name", "stage"], ["model_version"])
    unversioned = runs.withColumns(
        {
            "model_name": F.lit(None).cast("string"),
            "model_version": F.lit(None).cast("long"),
        }
    )
    return (
        build_entries(versions, "version", "model_name", "model_version")
        .union(build_entries(latest_by_stage, "stage", "model_name", "stage"))
        .union(build_entries(unversioned, "run", "run_id", "model_path"))
    )


def resolve_model_uris(
    uris: DataFrame, versions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add ``kind``, ``resolved``, ``model_version`` and ``run_id`` to distinct ``model_uri`` rows.

    String matching is exact. A stage resolves to its highest version.
    """
    parsed = uris.withColumns(_parse_model_uri(F.col("model_uri")))
    joined = parsed.join(
        _build_uri_lookup(versions, runs), _URI_COLUMNS, "left"
    ).fillna({"resolved": False})
    return joined.select(*uris.columns, "kind", "resolved", "model_version", "run_id")


def with_source_uris(
    uris: DataFrame, versions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Add ``run_id`` and ``source_uri`` to distinct ``model_uri`` rows, dropping unresolved ones.

    A registered model uses the source URI of its version, and a ``runs:/`` URI is its own source.
    """
    parsed = uris.withColumns(_parse_model_uri(F.col("model_uri")))
    join_keys = ["model_name", "model_version"]
    resolved = parsed.join(_build_uri_lookup(versions, runs), _URI_COLUMNS).join(
        versions.select(*join_keys, "source_uri"), join_keys, "left"
    )
    source = F.when(F.col("kind") == "run", F.col("model_uri")).otherwise(
        F.col("source_uri")
    )
    return resolved.select(*uris.columns, "run_id", source.alias("source_uri"))


def resolve_model_uri(
    model_uri: str, versions: DataFrame, runs: DataFrame
) -> DataFrame:
    """Return the ``model_version`` and ``run_id`` for a URI, or no rows if it does not resolve."""
    matches = _build_uri_lookup(versions, runs)
    for name, part in _parse_model_uri(F.lit(model_uri)).items():
        matches = matches.filter(F.col(name) == part)
    return matches.select("model_version", "run_id")
