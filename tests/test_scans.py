"""Check how many times end-to-end jobs scan the ledger on the code paths used at cluster scale."""

from unittest import mock

import pytest
from pyspark.sql.functions import expr

from riskloom.plans.features.ledger import FEATURE_INPUTS
from riskloom.plans.features.monthly import backfill
from riskloom.plans.features.table import build_feature_table
from riskloom.plans.features.untyped import UntypedFeatures
from riskloom.plans.scoring.scorecard import score_ledger
from riskloom.schemas import PAIR_KEYS
from riskloom.sources.bank import Bank
from tests.support import assert_rows_equal, make_df, get_query_plan


class ScanCountingTable:
    """DataFrame wrapper that counts scans with an accumulator."""

    def __init__(self, df):
        self._size = df.count()
        self._read = df.sparkSession.sparkContext.accumulator(0)
        rows_read = self._read

        def count_rows(batches):
            for batch in batches:
                rows_read.add(len(batch))
                yield batch

        self.rows = df.mapInArrow(count_rows, df.schema)

    @property
    def scans(self):
        return self._read.value / self._size


@pytest.fixture
def bank(spark, awkward_dir, as_if_large):
    return Bank(spark, awkward_dir)


def test_feature_table_scans_for_codes_and_aggregates_without_recomputing_joins(bank):
    ledger = ScanCountingTable(bank.ledger)
    customers = ScanCountingTable(bank.customers)
    build_feature_table(
        bank.accounts, bank.alerts, customers.rows, ledger.rows
    ).collect()
    # Customers are scanned for hot keys and then for the join. Detecting hot keys after the join would add a scan.
    assert (ledger.scans, customers.scans) == (2, 2)


def test_hot_pair_detection_is_skipped_without_hot_customers(spark, bank):
    accounts = ScanCountingTable(
        spark.range(5000).selectExpr(
            "string(id) AS acct_nbr", "string(id DIV 2) AS cust_id"
        )
    )
    build_feature_table(
        accounts.rows, bank.alerts, bank.customers, bank.ledger, "raw"
    ).collect()
    assert accounts.scans == 2


def test_type_inference_and_bad_cell_filters_are_pushed_down(spark):
    row = {
        "acct_nbr": "A",
        "cust_id": "C",
        "tx_amt": "x",
        "channel_code": "ATM",
        "trn_code": "7",
    }
    untyped = UntypedFeatures.of(
        make_df(spark, dict.fromkeys([*PAIR_KEYS, *FEATURE_INPUTS], "string"), [row])
    )
    df_class = type(untyped.pairs)
    with mock.patch.object(
        df_class, "first", autospec=True, side_effect=df_class.first
    ) as first_spy:
        assert_rows_equal(
            untyped.features().select("channel_code", "trn_code"), [("ATM", 7)]
        )
    assert "GreaterThan(width_0,0)" in get_query_plan(first_spy.call_args.args[0])
    assert "GreaterThan(bad_tx_amt,0)" in get_query_plan(untyped.bad_cells())


def test_scoring_scans_ledger_once_to_count_pairs_and_once_to_score(bank, tmp_path):
    ledger = ScanCountingTable(bank.ledger)
    score_ledger(ledger.rows, bank.accounts, bank.customers, str(tmp_path))
    assert ledger.scans == 2


@pytest.mark.parametrize("months", [1, 10])
def test_backfill_scans_for_periods_codes_and_aggregates_regardless_of_month_count(
    bank, tmp_path, months
):
    ledger = ScanCountingTable(
        bank.ledger.withColumn(
            "tx_date", expr(f"int(20000 + 31 * pmod(txn_id, {months}))")
        )
    )
    assert (
        backfill(ledger.rows, bank.alerts, str(tmp_path))
        .select("period")
        .distinct()
        .count()
        == months
    )
    assert ledger.scans == 3
