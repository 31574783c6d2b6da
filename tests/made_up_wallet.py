"""Generate small wallet datasets with many data quality issues.

All names, addresses and malformed lines are synthetic. Values are sampled from small pools, so duplicate keys,
timestamp ties and checksum/payload mismatches are far more common than in any real feed.
"""

from __future__ import annotations

import hashlib
import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strongroom.jobs.wallet import LINKS, PARENT_HUBS, SATELLITES, SCHEMAS

# Job cutoff timestamps, adjacent boundary values, and a time in New York's daylight saving gap.
TIMES = [
    datetime(2025, 1, 5, 23, 59, 59, 999999),
    datetime(2025, 1, 6),
    datetime(2025, 1, 31, 23, 59, 59),
    datetime(2025, 2, 1),
    datetime(2025, 2, 2),
    datetime(2025, 2, 2, 0, 0, 0, 1),
    datetime(2025, 2, 23),
    datetime(2025, 3, 1),
    datetime(2025, 3, 8, 3),
    datetime(2025, 3, 9, 2, 30, 0, 500000),
]
BUSINESS_KEYS = {
    "hub_transaction": [f"T{i}" for i in range(12)],
    "hub_account": ["A1", "a1", " A1 ", "A2", "A3", "A4", "A5", "A6", "Á7", "á7", ""],
    "hub_merchant": [f"M{i}" for i in range(9)],
    "hub_provider": ["P1", "P2", "p2"],
}
VALUE_POOLS = {
    "transaction_no": BUSINESS_KEYS["hub_transaction"],
    "account_no": BUSINESS_KEYS["hub_account"],
    "merchant_code": BUSINESS_KEYS["hub_merchant"][:2],
    "provider_code": BUSINESS_KEYS["hub_provider"],
    "changed_ts": TIMES,
    "txn_ts": TIMES,
    "op": ["I", "U", "U", "D", "d"],
    "name": [
        "Ana Peña",
        "ana pena",
        " Ana Peña ",
        "Ana Peña",
        "Ana 🙂eña",
        "Bo",
        "B",
        "",
        "  ",
    ],
    "category": ["fuel", "food"],
    "status": ["active", "ACTIVE", "active ", ""],
    "tags": [[], [""], ["a", "b"], ["b", "a"], ["a,b"], ["a", None]],
    "balance": [Decimal("0.50"), Decimal("-3.00"), Decimal("9999999999999999.99")],
    "credit_limit": [Decimal("0.00"), Decimal("100.00")],
    "amount": [Decimal("49.00"), Decimal("-0.10")],
    "fee": [Decimal("0.00"), Decimal("1.25")],
    "province": ["North", "Süd"],
    "city": ["Alba", "Bruma"],
    "postal_code": ["00000", "1"],
    "tier": [1, 2],
    "birth_date": [date(1900, 1, 1), date(1990, 5, 17)],
    "email": ["ana@mail.invalid", "bo@mail.invalid"],
    "memo": ["", "~", "1:a", "tab\tand\nline 🙂", "long " * 400],
    "card_kind": ["debit", "credit"],
    "card_last4": ["0001", "0002"],
    "cadence": ["weekly", "weekly", "monthly"],
    "trace_no": ["1", "2"],
    "ai_src_system": [1, 1, 1, 2, 3],
    "ai_current_flag": [1, 1, 1, 0, 0, 2],
    "ah_checksum": ["x", "x", "y", "X"],
    "line": [
        "M1|Café|food|active|qr,,web|2025-02-28",
        "M2||||| 2025-02-28",
        "M2|||||2024-02-29",
        "M3|a|b|c|,|2025-01-01",
        "M3|a|b|c|d|2025-02-30",
        "M3|a|b|c|d|2025-1-1",
        "M3|a|b|c|d|2025-01-01\n",
        "M3|a|b|c|d|",
        "M4|Bar|Grill|food|active|qr|2025-01-01",
        "merchant_code|name|category|status|tags|changed_on",
        "|a|b|c|d|2025-01-01",
        " | | | | |2025-01-01",
        "M5|cut o",
        "",
    ],
}


def source_hash(*values: str | None) -> str:
    encoded = "".join(
        "~" if value is None else f"{len(value)}:{value}" for value in values
    )
    return hashlib.md5(encoded.encode()).hexdigest()


def write_wallet(output_dir: Path, seed: int, size: int = 30) -> str:
    """Write all tables as Parquet, with about ``size`` rows per datastore, and return the output directory."""
    for name, records in _WalletGenerator(seed, size).tables().items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


class _WalletGenerator:
    def __init__(self, seed: int, size: int):
        self.random = random.Random(seed)
        self.size = size
        self.keys = {
            hub: [source_hash(key) for key in keys]
            for hub, keys in BUSINESS_KEYS.items()
        }
        self.keys |= {
            link: [source_hash(link, str(i)) for i in range(25)] for link in LINKS
        }
        self.keys["lnk_mandate"] = [
            source_hash(a, m)
            for a in VALUE_POOLS["account_no"]
            for m in VALUE_POOLS["merchant_code"]
        ]

    def tables(self) -> dict[str, list[dict]]:
        dates = [date(2025, 3, day) for day in (2, 9, 16, 23)]
        table_rows = {
            "landed_transactions": self.landed(5),
            "landed_accounts": [
                row | {"cards": self.cards()} for row in self.landed(4)
            ],
            "landed_mandates": [
                row | {"snapshot_date": self.random.choice(dates)}
                for row in self.landed(4)
            ],
            "landed_merchants": self.landed(3),
        }
        for row in table_rows["landed_mandates"][:1]:
            row |= {"snapshot_date": date(2025, 3, 20), "account_no": None}
        payment_key_columns = (
            "transaction_no",
            "account_no",
            "merchant_code",
            "provider_code",
        )
        payments = table_rows["landed_transactions"][:10]
        self.keys["lnk_payment"][:10] = [
            source_hash(*map(row.get, payment_key_columns)) for row in payments
        ]
        for layer in ("staged", "vault"):
            table_rows[f"{layer}_hubs"] = [
                self.hub_row(hub)
                for hub in BUSINESS_KEYS
                for _ in range(self.size * 2 // 3)
            ]
            table_rows[f"{layer}_links"] = [
                self.link_row(link)
                for link in LINKS
                for _ in range(self.link_size(link))
            ]
        table_rows["vault_sats"] = [
            self.satellite_row(name) for name in SATELLITES for _ in range(self.size)
        ]
        table_rows["staged_sats"] = [
            row for name in SATELLITES for row in self.batch(name)
        ]
        tables_with_ids = {
            name: self.numbered(records) for name, records in table_rows.items()
        }
        return tables_with_ids | {
            "account_reviews": self.verdicts(),
            "load_specs": self.specs(),
        }

    def pick(self, pool: list):
        return None if self.random.random() < 0.1 else self.random.choice(pool)

    def values(self, *columns: str) -> dict:
        return {column: self.pick(VALUE_POOLS[column]) for column in columns}

    def numbered(self, records: list[dict]) -> list[dict]:
        """Assign record IDs, duplicate some of the records and return them in random order."""
        rows = [
            record | {"record_id": record_id}
            for record_id, record in enumerate(records)
            for _ in range(
                self.random.choice([1] * 8 + [2, 4])
                if record.get("may_repeat", True)
                else 1
            )
        ]
        return self.random.sample(rows, len(rows))

    def landed(self, scale: int) -> list[dict]:
        return [
            self.values(*VALUE_POOLS) | {"landed_ts": self.random.choice(TIMES)}
            for _ in range(scale * self.size)
        ]

    def cards(self) -> list[dict | None] | None:
        cards = [
            self.values("card_kind", "card_last4") | {"slot": self.pick([1, 2, 3])}
            for _ in range(4)
        ]
        return self.pick([[self.pick(cards) for _ in range(self.random.randrange(6))]])

    def stored(self, datastore: str, key: str | None) -> dict:
        return {
            "datastore": datastore,
            "kh_key": key,
            "load_ts": self.random.choice(TIMES),
        }

    def hub_row(self, hub: str) -> dict:
        business_key = self.pick(BUSINESS_KEYS[hub])
        hash_key = self.pick(
            [source_hash(business_key)] * 8 + [self.random.choice(self.keys[hub])]
        )
        return (
            self.stored(hub, hash_key)
            | self.values("ai_src_system")
            | {"business_key": business_key}
        )

    def link_size(self, link: str) -> int:
        """Return the link's row count. Self-referencing links are sparse to avoid a single connected component."""
        return self.size if link in ("lnk_payment", "lnk_mandate") else self.size // 3

    def link_row(self, link: str) -> dict:
        parent_keys = {
            parent: self.pick([*self.keys[PARENT_HUBS[parent]], "in no hub"])
            for parent in LINKS[link]
        }
        return (
            self.stored(link, self.pick(self.keys[link]))
            | self.values("ai_src_system")
            | parent_keys
        )

    def satellite_row(self, name: str) -> dict:
        sub_sequences = [1, 2] if name == "sat_account_card" else [None] * 12 + [7]
        return (
            self.stored(name, self.pick(self.keys[SATELLITES[name].parent]))
            | self.values("ah_checksum", "ai_current_flag", *SATELLITES[name].payload)
            | {"ax_sub_sequence": self.pick(sub_sequences)}
        )

    def batch(self, name: str) -> list[dict]:
        """Generate staged satellite rows. Most batches only duplicate keys absent from the vault, so they can load."""
        rows = [self.satellite_row(name) for _ in range(self.size // 2)]
        if name == "sat_merchant" or self.random.random() < 0.2:
            return rows
        rows_by_key = {
            (row["kh_key"], name == "sat_account_card" and row["ax_sub_sequence"]): row
            for row in rows
        }
        new_key_rows = [
            self.satellite_row(name) | {"kh_key": "unseen"}
            for _ in range(self.size // 15)
        ]
        return [
            row | {"may_repeat": False} for row in rows_by_key.values()
        ] + new_key_rows

    def verdicts(self) -> list[dict]:
        accounts = [*VALUE_POOLS["account_no"], "unknown"]
        return [
            {
                "review_id": review_id,
                "account_no_a": self.random.choice(accounts),
                "account_no_b": self.random.choice(accounts),
                "is_same": self.pick([0, 1]),
            }
            for review_id in range(self.size)
        ]

    def specs(self) -> list[dict]:
        specs = [
            make_load_spec("hub", "hubs", "hub_account", "hub", 1),
            make_load_spec("hub", "hubs", "hub_merchant", "HUB", 2),
            make_load_spec(
                "hub", "hubs", "hub_account", "sat", 2, src_datastore_nm="hub_merchant"
            ),
            make_load_spec("hub", "hubs", "hub_account", None, 1, project=None),
            make_load_spec(
                "hub",
                "hubs",
                'odd, "name"/..\n ',
                "hub",
                1,
                src_datastore_nm="hub_provider",
            ),
            make_load_spec(
                "hub", "hubs", "", "hub", 1, src_datastore_nm="hub_provider"
            ),
            make_load_spec("hub", "hubs", "hub_provider", "hub", None),
            make_load_spec("lnk", "links", "lnk_payment", "lnk", 1),
            make_load_spec("lnk", "links", "lnk_same_account", "Same_As_Lnk", 1),
            make_load_spec("sat", "sats", "sat_merchant", "sat"),
            make_load_spec("sat", "sats", "sat_account_card", "sat_subseq"),
            make_load_spec("sat", "sats", "sat_mandate", "SAT_LNK"),
            make_load_spec(
                "sat", "sats", "sat_provider", "sat_lnk", src_datastore_nm="sat_payment"
            ),
            make_load_spec("more/loads", "sats", "sat_transaction", "sat"),
            make_load_spec("draft", "sats", "sat_mandate", "sat"),
            make_load_spec("draft", "sats", "sat_a", " sat"),
            make_load_spec("draft", "sats", "sat_b", "hub", 1),
            make_load_spec(
                "draft", "hubs", "hub_c", "hub", 1, src_dataset_nm="vault_hubs"
            ),
            make_load_spec(
                "draft", "hubs", "hub_d", "hub", 1, src_dataset_nm="staged_links"
            ),
            make_load_spec(
                "draft", "hubs", "hub_e", "hub", 1, tgt_datastore_hashkey_nm="KH_KEY"
            ),
            make_load_spec("draft", "hubs", None, "hub", 1),
        ]
        return self.random.sample(
            [spec | {"spec_id": 10 * i} for i, spec in enumerate(specs)], len(specs)
        )


def make_load_spec(
    flow: str,
    dataset_suffix: str,
    datastore: str | None,
    table_type: str | None,
    source_system: int | None = None,
    **overrides,
):
    return {
        "flow": flow,
        "project": "any project",
        "src_dataset_nm": f"staged_{dataset_suffix}",
        "src_datastore_nm": datastore,
        "src_datastore_hashkey_nm": "kh_key",
        "tgt_dataset_nm": f"vault_{dataset_suffix}",
        "tgt_datastore_nm": datastore,
        "tgt_datastore_hashkey_nm": "kh_key",
        "tgt_partition_id": source_system,
        "table_type": table_type,
    } | overrides
