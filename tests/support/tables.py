"""Small banking tables for tests. All data is synthetic."""

import random
import shutil
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from propenso import banking
from propenso.operators.trees import Ensemble, Node
from propenso.sources.pmml import NAMESPACE, write_model

MODEL_TABLES = (banking.LINEAR_MODELS, banking.MODEL_REGISTRY, banking.MODEL_FILES)

# Synthetic scorer responses, many of them deliberately malformed.
PAYLOADS = (
    '{"probability_1":0.25,"predicted_cc_acct_ind":0}',
    '{"probability_1":0.250,"predicted_cc_acct_ind":"1"}',
    '{ "predicted_cc_acct_ind" : 1.0, "probability_1": 1 }',
    '{"probability_1":7.5e-1,"predicted_cc_acct_ind":" 0 "}',
    '{"probability_1":"0.5","predicted_cc_acct_ind":1e0}',
    '{"probability_1":0,"predicted_cc_acct_ind":"1e0"}',
    '{"probability_1":-0.1,"predicted_cc_acct_ind":true}',
    '{"probability_1":0.6,"predicted_cc_acct_ind":[1]}',
    '{"probability_1":0.6,"predicted_cc_acct_ind":null}',
    '{"probability_1":0.9,"Predicted_cc_acct_ind":1}',
    '{"inner":{"probability_1":0.9,"predicted_cc_acct_ind":1}}',
    '[{"probability_1":0.9,"predicted_cc_acct_ind":1}]',
    '{"probability_1":0.9,"predicted_cc_acct_ind":1} and more',
    '{"predicted_cc_acct_ind":1,"probability_1":0.9',
    "null",
    " ",
    "",
    None,
)


def build_arrow_table(name: str, rows: Iterable[Sequence | Mapping]) -> pa.Table:
    """Build an Arrow table with the named table's schema. Missing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(banking.SCHEMAS[name]))
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, schema)


def write_tables(
    folder: Path, models_dir: str | None = None, **tables: Iterable
) -> str:
    """Write all tables as Parquet. Omitted ones are empty, or for models copied from models_dir."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in banking.SCHEMAS:
        if models_dir and name in MODEL_TABLES and name not in tables:
            shutil.copyfile(f"{models_dir}/{name}.parquet", folder / f"{name}.parquet")
        else:
            pq.write_table(
                build_arrow_table(name, tables.get(name, [])),
                folder / f"{name}.parquet",
            )
    return str(folder)


def build_edge_case_tables() -> dict[str, list]:
    """Build tables with nulls, duplicates, ties, orphan rows, extreme values and skewed keys."""
    rng = random.Random(7)

    def maybe_null(value, null_rate=0.15):
        return None if rng.random() < null_rate else value

    def random_amount(*edge_values: str):
        typical_amount = Decimal(rng.randrange(-20_000, 900_000)) / 100
        return maybe_null(
            Decimal(rng.choice(edge_values)) if rng.random() < 0.1 else typical_amount
        )

    def choose_or_null(*values):
        return maybe_null(rng.choice(values))

    def random_features(scale: int) -> dict:
        row = {}
        for name, dtype in banking.FEATURES.items():
            if dtype == "double":
                row[name] = rng.choice([0.0, rng.uniform(-40, 900) * scale])
            else:
                row[name] = rng.randrange(2 if name.endswith("_ind") else 7 * scale)
        row |= {
            "state_code": choose_or_null("CA", "CA", "NY", "ca", ""),
            "oh_resident_ind": 0,
        }
        return {name: maybe_null(value, 0.01) for name, value in row.items()}

    customers = [
        (
            cust_id,
            random_amount("0", "1234567890123.45"),
            choose_or_null(0, 18, 33, 47, 121),
            choose_or_null(-1, 0, 4, 5, 30),
            choose_or_null(0, 1, 2),
            choose_or_null("M", "F", "f", " M", "", "Ｆ"),
            choose_or_null(0, 1, 2, 3, 4, 9),
            choose_or_null("CA", "NY", "OH", "WA", "ny", "TX ", "", "ＯＨ", "𝐂𝐀"),
        )
        for cust_id in range(-5, 55)
    ]
    accounts = [
        (
            acct_nbr,
            choose_or_null(3, rng.randrange(-5, 70), rng.randrange(-5, 70)),
            choose_or_null("CK", "CK", "SV", "CC", "CC", "cc", "CK ", ""),
            random_amount("0", "999999999999.99"),
            random_amount("-0.01"),
        )
        for acct_nbr in range(120)
    ]
    transactions = [
        (
            tran_id,
            choose_or_null(8, rng.randrange(90), rng.randrange(110, 130)),
            choose_or_null(
                date(1970, 1, 1), *(date(2023, month, 28) for month in (3, 4, 9, 12))
            ),
            random_amount("0", "-77777777777.77"),
            choose_or_null(Decimal(0), Decimal("0.01"), Decimal("-3.50")),
            datetime(rng.choice([2021, 2023, 2024]), 1, 1)
            - timedelta(microseconds=tran_id % 2),
            choose_or_null("", " ", "rent", "Rent", "null", "振込 " * 900),
        )
        for tran_id in range(700)
    ]
    shared_features = random_features(1)
    snapshot = [
        {"cust_id": n} | (random_features(1) if n % 3 else shared_features)
        for n in range(-20, 880)
    ]
    timestamps = [
        datetime(2025, 1, 1),
        datetime(2025, 1, 6),
        datetime(2025, 5, 19, 7, 45, 10),
    ]
    timestamps += [
        datetime(2025, 3, 1) - timedelta(microseconds=1),
        datetime(2025, 4, 2),
    ]
    updates = [
        {
            "update_id": update_id,
            "cust_id": rng.choice([11, rng.randrange(1000), rng.randrange(1000)]),
            "computed_at": rng.choice(timestamps),
        }
        | random_features(2)
        for update_id in rng.sample(range(10_000), 300)
    ]
    scorers = ["big", "big", "a/b"]
    responses = [
        (
            rng.randrange(50),
            rng.choice(scorers),
            rng.choice(timestamps),
            choose_or_null(0, 1),
            payload,
        )
        for payload in PAYLOADS * 12
    ]
    responses += [
        (1, "silent", timestamps[0], 1, None),
        (1, "one class", timestamps[0], 1, PAYLOADS[0]),
    ]
    return {
        banking.CUSTOMERS: customers,
        banking.ACCOUNTS: accounts,
        banking.TRANSACTIONS: transactions
        + rng.sample(transactions, 40)
        + transactions[:1] * 300,
        banking.SNAPSHOT: snapshot,
        banking.SNAPSHOT_SPLIT: [
            (n, rng.choice([1] * 7 + [2, 2, 3])) for n in range(-15, 900)
        ],
        banking.FEATURE_UPDATES: updates + rng.sample(updates, 30) + updates[:1] * 150,
        banking.SCORER_LOG: responses + responses[:20],
    }


def build_edge_case_model_tables() -> dict[str, list]:
    """Build models with tied deployments, unusual names, leaf-only trees and no default children."""

    def build_pmml(*trees: list[Node]) -> bytes:
        scaling = [("age_bins", 1.0, 0.0), ("ck_avg_bal", -0.5, 3.0)]
        return write_model(
            Ensemble(trees, -0.25, 1.5), scaling, banking.TARGET
        ).encode()

    age_tree = [
        Node(0, None, -7, 5, "age_bins", 1.0, 0.0, 3.0, True),
        Node(-7, 1.0),
        Node(5, -2.0),
    ]
    balance_age_tree = [
        Node(9, None, 4, 0, "ck_avg_bal", -0.5, 3.0, 3.0, False, False),
        Node(4, 0.5),
    ]
    balance_age_tree += age_tree
    without_scaling = build_pmml(age_tree).replace(
        b'field="scaled(age_bins)"', b'field="age_bins"'
    )
    without_namespace = build_pmml(balance_age_tree).replace(
        f' xmlns="{NAMESPACE}"'.encode(), b""
    )
    earlier = datetime(2025, 1, 6)
    later = datetime(2025, 4, 2)
    return {
        banking.MODEL_REGISTRY: [
            ("leaf", "cards", build_pmml([Node(0, 0.25)]), earlier),
            ("-direct", "it's other", without_scaling, earlier),
            ("z-1", "cards", without_namespace, later),
            (
                "é-1-2",
                "cards",
                build_pmml(balance_age_tree, [Node(3, 0.0)], age_tree),
                later,
            ),
        ],
        # The last three uploads are deliberately corrupted.
        banking.MODEL_FILES: [
            ("new/1", "cards", build_pmml(age_tree, balance_age_tree)),
            ("leaf only", "", build_pmml([Node(1, -3.0)])),
            ("empty", "cards", b""),
            ("not text", "cards", bytes(range(256))),
            (
                "stranger",
                "cards",
                build_pmml(age_tree).replace(b"age_bins", b"shoe_size"),
            ),
        ],
    }


def build_all_null_tables() -> dict[str, list]:
    """Build tables whose nullable columns contain only nulls."""
    timestamp = datetime(2025, 3, 1)
    return {
        banking.CUSTOMERS: [{"cust_id": n} for n in range(3)],
        banking.ACCOUNTS: [(1, 0, "CK"), (2, 0, "SV"), (3, 1, "CC"), (4,)],
        banking.TRANSACTIONS: [
            {"tran_id": n, "acct_nbr": n, "posted_at": timestamp} for n in (1, 3)
        ],
        banking.SNAPSHOT: [{"cust_id": n} for n in range(4)],
        banking.SNAPSHOT_SPLIT: [(0, 1), (1, 1), (2, 2)],
        banking.FEATURE_UPDATES: [(1, 1, timestamp)],
        banking.SCORER_LOG: [(1, "only", timestamp)],
    }
