"""Tests for marts, audits and backfills on a synthetic wallet dataset small enough to verify by hand."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom.cli import jobs
from strongroom.jobs import cycles
from strongroom.jobs.payment_mart import PaymentMart
from strongroom.jobs.wallet import SCHEMAS, Wallet
from tests.made_up_wallet import make_load_spec, source_hash
from tests.support import to_multiset

ANN, BOB, SHOP, PAYMENT, UNLOADED = map(source_hash, ["ann", "bob", "shop", "t1", "t2"])
# Two Mondays and a Tuesday in January, and a Monday in February.
JAN6 = datetime(2025, 1, 6)
JAN13 = datetime(2025, 1, 13)
JAN14 = datetime(2025, 1, 14)
FEB3 = datetime(2025, 2, 3)
SUNDAYS = [date(2025, 1, 12), date(2025, 1, 19), date(2025, 2, 9)]


def register(record_id, datastore, key, load_ts=JAN6, **extra_fields):
    return {
        "record_id": record_id,
        "datastore": datastore,
        "kh_key": key,
        "ai_src_system": 1,
        "load_ts": load_ts,
        **extra_fields,
    }


def version(record_id, datastore, key, load_ts, current_flag, checksum, **payload):
    return register(
        record_id,
        datastore,
        key,
        load_ts,
        ai_current_flag=current_flag,
        ah_checksum=checksum,
        **payload,
    )


def landed(record_id, landed_ts, changed=None, **extra_fields):
    return {
        "record_id": record_id,
        "landed_ts": landed_ts,
        "changed_ts": changed or landed_ts,
        **extra_fields,
    }


def make_mandate(record_id, snapshot_index, account_no, amount):
    business_keys = {"account_no": account_no, "merchant_code": "shop"}
    return landed(
        record_id,
        FEB3,
        snapshot_date=SUNDAYS[snapshot_index],
        amount=amount,
        **business_keys,
    )


PARTIES = {"kh_transaction": PAYMENT, "kh_account": ANN, "kh_merchant": SHOP}
TABLES = {
    "vault_hubs": [
        register(1, "hub_account", ANN, business_key="ann"),
        register(2, "hub_account", ANN, JAN13, business_key="ANN"),
        register(3, "hub_account", BOB, JAN14, business_key="bob"),
        register(4, "hub_merchant", SHOP, business_key="shop"),
        register(5, "hub_transaction", PAYMENT, business_key="t1"),
    ],
    "vault_links": [
        register(1, "lnk_payment", "first route", kh_provider="p1", **PARTIES),
        register(2, "lnk_payment", "second route", JAN14, **PARTIES),
        register(3, "lnk_mandate", "order", JAN13, kh_account=BOB, kh_merchant=SHOP),
    ],
    "vault_sats": [
        version(
            1, "sat_account_location", ANN, JAN6, 0, "a", province="north", city="Ayr"
        ),
        version(
            2, "sat_account_location", ANN, FEB3, 1, "b", province="south", city="Rye"
        ),
        version(3, "sat_account_personal", BOB, JAN14, 0, "c", name="Bob"),
        version(
            4, "sat_transaction", PAYMENT, JAN14, 1, "d", status="created", txn_ts=JAN13
        ),
        version(5, "sat_payment", "second route", JAN14, 1, "e", amount=10, fee=1),
        version(6, "sat_mandate", "order", JAN13, 1, "f"),
    ],
    "staged_hubs": [
        register(1, "hub_account", "another hash", business_key="ann"),
        register(2, "hub_account", ANN, business_key="cy"),
        register(3, "hub_account", BOB, business_key="di"),
    ],
    # The first two rows have the same load_ts and record_id as the stored versions they replace.
    "staged_sats": [
        version(
            2, "sat_account_location", ANN, FEB3, 1, "g", province="west", city="Ely"
        ),
        version(
            4, "sat_transaction", PAYMENT, JAN14, 1, "h", status="settled", txn_ts=JAN13
        ),
        version(7, "sat_payment", "second route", FEB3, 1, "e", amount=99, fee=1),
    ],
    "landed_transactions": [
        landed(1, JAN13, transaction_no="t1", status="created"),
        landed(2, JAN14, transaction_no="t1", status="settled"),
        landed(3, JAN14, transaction_no="t2", status="created"),
    ],
    "landed_accounts": [
        landed(1, JAN6, account_no="ann", op="I", status="open"),
        landed(2, JAN14, account_no="ann", op="U", status="open"),
        landed(3, FEB3, JAN13, account_no="ann", op="U", status="frozen"),
        landed(4, JAN6, account_no="bob", op="D"),
    ],
    "landed_mandates": [
        make_mandate(1, 0, "ann", 5),
        make_mandate(2, 0, "bob", 7),
        make_mandate(3, 1, "ann", 6),
        make_mandate(4, 2, "ann", 6),
    ],
    "load_specs": [
        make_load_spec("sat", "sats", "sat_account_location", "sat", spec_id=1),
        make_load_spec("sat", "sats", "sat_transaction", "sat", spec_id=2),
        make_load_spec("hub", "hubs", "hub_account", None, 1, spec_id=3)
        | dict.fromkeys(
            ["src_datastore_hashkey_nm", "tgt_datastore_hashkey_nm"], "business_key"
        ),
        make_load_spec("lnk", "links", "hub_account", "lnk", 1, spec_id=4),
    ],
}

# Job name -> (columns to compare, expected rows).
EXPECTED = {
    "satellite_validity_periods": (
        "record_id version_no valid_to",
        [
            (1, 1, FEB3),
            (2, 2, None),
            (3, 1, None),
            (4, 1, None),
            (5, 1, None),
            (6, 1, None),
        ],
    ),
    "satellites_as_of": (
        "record_id later_versions changed_since",
        [(1, 1, True), (3, 0, False), (4, 0, False), (5, 0, False), (6, 0, False)],
    ),
    "account_point_in_time_table": (
        "kh_key snapshot_date location_record_id personal_record_id",
        [
            (ANN, SUNDAYS[0], 1, None),
            (ANN, SUNDAYS[1], 1, None),
            (ANN, SUNDAYS[2], 2, None),
        ]
        + [(BOB, SUNDAYS[1], None, 3), (BOB, SUNDAYS[2], None, 3)],
    ),
    "account_current_dimension": (
        "account_no city name card_count",
        [("ann", "Rye", None, 0), ("bob", None, None, 0)],
    ),
    "account_history_dimension": (
        "kh_key valid_from valid_to city",
        [
            (ANN, JAN6.date(), FEB3.date(), "Ayr"),
            (ANN, FEB3.date(), None, "Rye"),
            (BOB, JAN14.date(), None, None),
        ],
    ),
    "driving_key_effectivity": (
        "kh_key effective_from effective_to ai_current_flag",
        [("first route", JAN6, JAN14, 0), ("second route", JAN14, None, 1)],
    ),
    "payment_fact": (
        "status amount account_province merchant_category",
        [("created", 10, "north", None)],
    ),
    "account_merchant_bridge": (
        "kh_account transactions first_load_ts last_load_ts active_mandate",
        [(ANN, 1, JAN6, JAN14, False), (BOB, 0, JAN13, JAN13, True)],
    ),
    "duplicate_key_audit": (
        "kh_key row_count first_load_ts last_load_ts",
        [(ANN, 2, JAN6, JAN13)],
    ),
    "hash_key_audit": (
        "record_id issue",
        [
            (1, "collision"),
            (1, "variant"),
            (2, "collision"),
            (2, "variant"),
            (2, "wrong_hash"),
        ],
    ),
    "link_orphan_audit": (
        "parent_column missing_key link_rows",
        [("kh_provider", "p1", 1)],
    ),
    "satellite_coverage_audit": (
        "datastore undescribed_keys closed_keys",
        [
            ("sat_account_location", 1, 0),
            ("sat_account_personal", 1, 1),
            ("sat_merchant", 1, 0),
            ("sat_payment", 1, 0),
        ]
        + [
            ("sat_account_card", 2, 0),
            ("sat_account_financial", 2, 0),
            ("sat_account_operational", 2, 0),
        ]
        + [("sat_mandate", 0, 0), ("sat_provider", 0, 0), ("sat_transaction", 0, 0)],
    ),
    "current_flag_audit": (
        "datastore kh_key issue",
        [("sat_account_personal", BOB, "none_current")],
    ),
    "checksum_drift_audit": (
        "staged_record_id current_record_id finding",
        [(7, 5, "missed_change")],
    ),
    "landing_reconciliation": (
        "kh_key finding",
        [(PAYMENT, "status_differs"), (UNLOADED, "not_in_hub")],
    ),
    "satellite_backfill": (
        "datastore record_id ai_current_flag",
        [
            ("sat_account_financial", 1, 1),
            ("sat_account_location", 1, 1),
            ("sat_account_personal", 1, 1),
        ]
        + [("sat_account_operational", 1, 0), ("sat_account_operational", 3, 1)],
    ),
    "link_satellite_backfill": (
        "amount from_date to_date end_reason",
        [
            (5, *SUNDAYS[:2], "changed"),
            (6, SUNDAYS[1], None, None),
            (7, *SUNDAYS[:2], "absent"),
        ],
    ),
    "late_row_history_repair": (
        "record_id status valid_to late",
        [
            (1, "open", JAN13, False),
            (3, "frozen", JAN14, True),
            (2, "open", None, False),
        ],
    ),
    "status_tracking_satellite": (
        "record_id kh_key event",
        [(1, ANN, "created"), (4, BOB, "deleted")],
    ),
    "hub_only_flow": ("spec_id outcome modified rows_after", [(3, "loaded", 2, 5)]),
    "load_spec_validation": (
        "spec_id problem",
        [(1, None), (2, None), (3, "missing_field"), (4, None)],
    ),
    "shared_vault_cycle": (
        "account_no city name flag_issues erased",
        [("ann", "Ely", None, 0, False), ("bob", None, None, 1, True)],
    ),
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("worked")
    for name, schema_ddl in SCHEMAS.items():
        table = pa.Table.from_pylist(
            TABLES.get(name, []), to_arrow_schema(StructType.fromDDL(schema_ddl))
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("name", EXPECTED)
def test_job_returns_expected_rows(spark, data_dir, name):
    columns, expected_rows = EXPECTED[name]
    assert to_multiset(
        jobs()[name](spark, data_dir).select(*columns.split())
    ) == to_multiset(expected_rows)


def test_mart_refresh_regroups_settled_payment_and_is_idempotent(
    spark, data_dir, warehouse
):
    totals_df = cycles.payment_mart_refresh(spark, data_dir, warehouse.root.path)
    assert to_multiset(totals_df) == to_multiset(
        [(SHOP, JAN13.date(), "settled", 1, 10, 1, "new")]
    )

    mart = PaymentMart(Wallet(spark, data_dir, warehouse.root.path))
    facts_before = to_multiset(mart.facts.read())
    mart.refresh(
        {
            name: warehouse.read("load_changes", name)
            for name in ("sat_transaction", "sat_account_location")
        }
    )
    assert (to_multiset(mart.facts.read()), to_multiset(mart.totals.read())) == (
        facts_before,
        to_multiset(totals_df.drop("change")),
    )
