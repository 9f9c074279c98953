"""Single-pass computation of ledger features from untyped CSV strings.

Inferring a column's type requires all of its values. To avoid one scan for schema inference and another for the
features, a single aggregation computes both the numeric and string results per pair, along with the widest type seen.
The final type is then resolved from the materialized per-pair table.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import get, lit

from riskloom.functions.measures import most_frequent
from riskloom.functions.numbers import parse_double_sql
from riskloom.functions.predicates import not_null
from riskloom.operators.nulls import null_if_missing_sql
from riskloom.operators.rows import union_by_name
from riskloom.plans.features.ledger import (
    CODE_FEATURES,
    FEATURE_INPUTS,
    FEATURE_TYPES,
    feature_aggregates,
)
from riskloom.plans.ingest.ledger_files import read_folder, text_cells
from riskloom.schemas import PAIR_KEYS, quoted
from riskloom.session import map_concurrently
from riskloom.sources.csv import (
    INFERRED_TYPES,
    cell_value_sql,
    narrowest_type_sql,
    write_csv,
)
from riskloom.sources.workspace import materialize

NUMERIC_INPUTS = (
    "tx_amt",
    "drcr",
    "mb_check",
    "eb_check",
    "same_number_ip",
    "same_number_uuid",
)
_NUMERIC_FEATURES = [name for name in FEATURE_TYPES if name not in CODE_FEATURES]


@dataclass(frozen=True)
class UntypedFeatures:
    """Materialized aggregates with one row per pair (including null keys) and the mode of each column in ``codes``."""

    pairs: DataFrame
    codes: Sequence[str]

    @classmethod
    def of(
        cls,
        raw_df: DataFrame,
        code_columns: Sequence[str] = CODE_FEATURES,
        infinities: bool = True,
    ) -> UntypedFeatures:
        """Aggregate string-typed keys, feature inputs and ``code_columns``. ``infinities`` parses 'inf' as a number."""

        def parse_number_sql(name: str) -> str:
            return (
                cell_value_sql(quoted(name), "double")
                if infinities
                else parse_double_sql(quoted(name))
            )

        parsed = raw_df.selectExpr(
            *(f"{name} AS {name}" for name in (*PAIR_KEYS, "tx_time", "own_trans_id")),
            *(f"{name} AS {name}_text" for name in NUMERIC_INPUTS),
            *(f"{parse_number_sql(name)} AS {name}" for name in NUMERIC_INPUTS),
            *(
                f"{quoted(name)} AS text_{index}"
                for index, name in enumerate(code_columns)
            ),
            # Adding zero normalizes -0 to 0 so that both count as the same code.
            *(
                f"{parse_number_sql(name)} + 0 AS number_{index}"
                for index, name in enumerate(code_columns)
            ),
        )
        agg_exprs = [
            expr.alias(name)
            for name, expr in feature_aggregates().items()
            if name in _NUMERIC_FEATURES
        ]
        for name in NUMERIC_INPUTS:
            agg_exprs.append(
                F.expr(
                    f"count_if({name} IS NULL AND {name}_text IS NOT NULL) AS bad_{name}"
                )
            )
        for index in range(len(code_columns)):
            text_col, number_col = f"text_{index}", f"number_{index}"
            is_fraction = f"NOT {number_col} <=> try_cast({number_col} AS BIGINT)"
            type_rank = f"CASE WHEN {text_col} IS NULL THEN 0 WHEN {number_col} IS NULL THEN 2 ELSE int({is_fraction}) END"
            agg_exprs += [
                F.expr(f"max({type_rank}) AS width_{index}"),
                *(most_frequent(c).alias(c) for c in (text_col, number_col)),
            ]
        return cls(
            materialize(parsed.groupBy(*PAIR_KEYS).agg(*agg_exprs)), code_columns
        )

    def features(self) -> DataFrame:
        """Return the features of each pair with non-null keys; ``bad_cells`` counts invalid values treated as null.

        A code column is numeric if all of its values in the ledger are numbers. Otherwise it keeps the raw strings.
        """
        rank_columns = [f"width_{index}" for index in range(len(self.codes))]
        type_ranks = (
            self._with_any(rank_columns)
            .selectExpr(*(f"nvl(max({name}), 0)" for name in rank_columns))
            .first()
        )
        modes = [
            F.expr(
                (f"bigint(number_{index})", f"number_{index}", f"text_{index}")[
                    type_ranks[index]
                ]
            ).alias(name)
            for index, name in enumerate(self.codes)
        ]
        invalid_count = F.expr(
            " + ".join(f"bad_{name}" for name in NUMERIC_INPUTS)
        ).alias("bad_cells")
        return self.pairs.filter(not_null(*PAIR_KEYS)).select(
            *PAIR_KEYS, *_NUMERIC_FEATURES, *modes, invalid_count
        )

    def bad_cells(self) -> DataFrame:
        """Count the non-null ``cells`` that fail numeric parsing, per pair and ``column_name``."""
        map_args = ", ".join(f"'{name}', bad_{name}" for name in NUMERIC_INPUTS)
        affected_pairs = self._with_any([f"bad_{name}" for name in NUMERIC_INPUTS])
        return affected_pairs.selectExpr(
            *PAIR_KEYS, f"explode(map({map_args})) AS (column_name, cells)"
        ).filter("cells > 0")

    def _with_any(self, columns: Sequence[str]) -> DataFrame:
        """Filter to pairs where any of ``columns`` is positive. Predicate pushdown skips row groups with no match."""
        return self.pairs.filter(
            " OR ".join(f"{name} > 0" for name in columns) or "false"
        )


def run_untyped_job(
    spark: SparkSession,
    paths: Sequence[str],
    code_columns: Sequence[str],
    output_path: str,
) -> DataFrame:
    """Run ``build_features_from_files`` on the CSV files at or under ``paths``."""
    return build_features_from_files(
        union_by_name(read_folder(spark, path) for path in paths),
        code_columns,
        output_path,
    )


def build_features_from_files(
    files_df: DataFrame, code_columns: Sequence[str], output_path: str
) -> DataFrame:
    """Compute features and the modes of ``code_columns`` from raw ledger files, each with its own header.

    Writes four CSV directories under ``output_path``: ``features``, ``types`` (inferred column types), ``bad_cells``
    (unparseable numeric values) and ``set_aside`` (records quarantined for having more fields than their header).
    """
    code_columns = [name.lower() for name in code_columns]
    records = materialize(
        text_cells(
            files_df, list(dict.fromkeys([*PAIR_KEYS, *FEATURE_INPUTS, *code_columns]))
        )
    )
    valid_records = records.filter("NOT too_long")
    lineage_columns = ["file_id", "file_name", "record_number"]
    features = UntypedFeatures.of(
        valid_records, code_columns, infinities=False
    ).features()
    dtypes = dict(features.dtypes)
    features = features.withColumns(
        {
            name: F.expr(_format_code_sql(quoted(name), dtypes[name]))
            for name in code_columns
        }
    )

    widest_type_index = F.expr(
        f"nvl(max({narrowest_type_sql('cell')}), {INFERRED_TYPES.index('string')})"
    )
    exploded_cells = valid_records.selectExpr(
        "inline(arrays_zip(names, cells)) AS (column_name, cell)"
    )
    by_column = exploded_cells.withColumn(
        "cell", F.expr(null_if_missing_sql("cell"))
    ).groupBy("column_name")
    numeric_cells = valid_records.unpivot(
        lineage_columns, list(NUMERIC_INPUTS), "column_name", "cell"
    )
    outputs = {
        "features": features,
        "types": by_column.agg(
            get(lit(list(INFERRED_TYPES)), widest_type_index).alias("inferred_type")
        ),
        "bad_cells": numeric_cells.filter(
            f"cell IS NOT NULL AND {parse_double_sql('cell')} IS NULL"
        ),
        "set_aside": records.filter("too_long IS NOT FALSE").select(
            *lineage_columns, "record"
        ),
    }
    map_concurrently(
        files_df.sparkSession,
        lambda name: write_csv(outputs[name], f"{output_path}/{name}"),
        outputs,
    )
    return features


def _format_code_sql(column: str, dtype: str) -> str:
    """Return SQL that casts a code to string, formatting whole numbers without decimals even in a double column."""
    as_integer = f"try_cast({column} AS DECIMAL(38))"
    return (
        f"IF({column} = {as_integer}, string({as_integer}), string({column}))"
        if dtype == "double"
        else f"string({column})"
    )
