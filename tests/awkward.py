"""Small edge-case versions of the bank tables. All values are synthetic.

The data is skewed: one account/customer pair accounts for a third of each table, and one counterparty for a third of
the transactions. It includes null, empty, padded and non-ASCII keys, duplicate rows, dates before 1970, a gap of
months between dates, and NaN and infinite values.
"""

import json
import random
from datetime import datetime, timedelta

import pyarrow.parquet as pq

from riskloom.schemas import SCORING_FIELDS
from riskloom.sources.bank import TABLES
from tests.support import make_arrow_table

NAN, INF = float("nan"), float("inf")
HOT_PAIR = ("MERCHANT", "ID-M7")
DAYS = [*range(20020, 20034), *range(20088, 20094)]
HOURS = [
    "0",
    "3",
    "6",
    "7",
    "8",
    "10",
    "23",
    "06",
    "6.5",
    " 5",
    "4\t",
    "+3",
    "2e0",
    ".5",
    "24",
    "-1",
    "14:30",
    "",
    "０３",
    "1d",
]
RESPONSE_BODIES = [
    '{"risk_label": null, "risk_score": 0.125, "explanation": null}',
    '{"explanation": "a \\"b\\"\\n\\u00e9", "risk_score": 0.615, "risk_label": 1, "meta": {"risk_score": 9}}',
    '{"risk_label": " High ", "risk_score": 1, "explanation": "100% sure"}',
    '{"risk_label": "low", "risk_score": -25e-3, "explanation": ""}',
    '{"risk_label": "low", "risk_score": "0.5", "explanation": "e"}',
    '{"risk_label": "low", "risk_score": 0.5}',
    '{"RISK_LABEL": "low", "RISK_SCORE": 0.5, "EXPLANATION": "e"}',
    '[{"risk_label": "low", "risk_score": 0.5, "explanation": "e"}]',
    '{"risk_label": "low", "risk_score": 0.5, "explanation": "e"} trailing',
    '{"risk_label": "low", "risk_score": 0.5, "explanation": "cut',
    "<html>busy</html>",
    "",
    None,
]


def write_tables(output_dir, tables):
    """Write all seven bank tables as Parquet. Tables missing from ``tables`` are written empty."""
    for name, fields in TABLES.items():
        pq.write_table(
            make_arrow_table(fields, tables.get(name, [])),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    pairs = [(f"A{i}", f"C{i // 2}") for i in range(70)]
    pairs += [
        ("A1", "C9"),
        (None, "C1"),
        ("A2", None),
        (None, None),
        ("", "C3"),
        ("", ""),
        (" A4", "C2"),
        ("帳戶", "Ｃ"),
    ]

    def sample_pair():
        account, customer = HOT_PAIR if rng.random() < 1 / 3 else rng.choice(pairs)
        return {"acct_nbr": account, "cust_id": customer}

    def sample_nullable(*values):
        return None if rng.random() < 0.1 else rng.choice(values)

    def add_duplicates(rows):
        rows = (
            rows + rng.choices(rows, k=len(rows) // 10) + [rows[0]] * (len(rows) // 10)
        )
        return rng.sample(rows, len(rows))

    def make_transaction():
        holder = (
            sample_pair()
            if rng.random() < 0.99
            else {"acct_nbr": "merchant ", "cust_id": "id-M7"}
        )
        return {
            **holder,
            "tx_date": (
                sample_nullable(*DAYS)
                if holder["acct_nbr"] != "A7"
                else rng.choice([-1, 0, 1])
            ),
            "tx_time": sample_nullable(*HOURS),
            "drcr": sample_nullable(1, 1, 1, 2, 2, 9),
            "tx_amt": sample_nullable(
                0.0,
                -50.0,
                100.0,
                9000.0,
                10000.0,
                11000.0,
                *([NAN, INF] if holder["cust_id"] is None else []),
            ),
            "pb_bal": sample_nullable(100.0, 200.0, 10100.0, NAN, -INF),
            "own_trans_acct": (
                "BILLER"
                if rng.random() < 1 / 3
                else sample_nullable(sample_pair()["acct_nbr"])
            ),
            "own_trans_id": sample_nullable(
                "ID99999", "id99999", "", *[f"P{i}" for i in range(9)]
            ),
            "channel_code": sample_nullable(0, 3, 17, -2),
            "trn_code": sample_nullable(5, 20, 100),
            "branch_no": sample_nullable("B1", "B2", ""),
            "emp_no": sample_nullable("E1", "E2"),
            "mb_check": sample_nullable(0, 1, 5, -1, 2_000_000_000),
            "eb_check": sample_nullable(0, 0, 2),
            "same_number_ip": sample_nullable(*[0] * 12, 1, 9),
            "same_number_uuid": sample_nullable(*[0] * 12, 1),
            "day_of_week": sample_nullable(0, 3, 6, 7, -1),
        }

    def make_request(request_id):
        flag_fields = {
            name: sample_nullable("0", "0", "1", "1", " 1", "１", "")
            for name in SCORING_FIELDS
            if name.startswith(("same", "is_", "cancel"))
        }
        txn_fields = {
            name: (
                value
                if value is None
                else (float if SCORING_FIELDS[name] == "double" else str)(value)
            )
            for name, value in make_transaction().items()
        }
        return {
            **txn_fields,
            **flag_fields,
            "request_id": request_id,
            "submitted_at": datetime(1970, 1, 1)
            + timedelta(days=rng.choice(DAYS), seconds=rng.choice([0, 7200, 86399])),
            "drcr": sample_nullable("1", "2", "D", " c ", "out"),
            "emp_no": sample_nullable(
                "E1",
                ' a,"b"\\ ',
                "two\nlines",
                "dos\r\nlines",
                "old\rmac",
                "N/A",
                "\t",
                "櫃檯 🖊",
                "#1",
            ),
        }

    def generate_responses(request):
        for _ in range(
            60 if request["request_id"] == 5 else rng.choice([0, 1, 1, 1, 2])
        ):
            prediction = {
                "risk_label": "low",
                "risk_score": rng.randrange(20) / 20,
                "explanation": "fine",
            }
            latency = timedelta(
                microseconds=rng.choice(
                    [-1, 0, 1500, 2_000_000, 60_000_000, 60_000_001]
                )
            )
            yield {
                "request_id": request["request_id"] if rng.random() < 0.95 else -1,
                "received_at": request["submitted_at"] + latency,
                "status": sample_nullable(*[200] * 9, 503),
                "body": (
                    json.dumps(prediction)
                    if rng.random() < 0.6
                    else rng.choice(RESPONSE_BODIES)
                ),
                "error": "no answer" if rng.random() < 0.05 else None,
            }

    requests = [make_request(i) for i in range(150)]
    requests += [{**rng.choice(requests[:9]), "request_id": -10 - i} for i in range(30)]
    responses = [
        response for request in requests for response in generate_responses(request)
    ]
    txn_ids = rng.sample(range(-(2**61), 2**61), 900)
    return {
        "savings_txns": add_duplicates(
            [
                {"txn_id": txn_id, "load_dt": rng.choice(DAYS), **make_transaction()}
                for txn_id in txn_ids
            ]
        ),
        "accounts": add_duplicates(
            [
                {
                    **sample_pair(),
                    "cancel_no_contact": sample_nullable(0, 1),
                    "is_digital": sample_nullable(0, 1),
                    "acct_open_dt": sample_nullable(0, 900, 19000),
                }
                for _ in range(120)
            ]
        ),
        "account_alerts": add_duplicates(
            [{**sample_pair(), "data_dt": sample_nullable(0, *DAYS)} for _ in range(20)]
        ),
        "bank_customers": add_duplicates(
            [
                {
                    "cust_id": sample_pair()["cust_id"],
                    "aum_amt": sample_nullable(0.0, 5e6, 1.5e7),
                    "date_of_birth": sample_nullable(30, 999),
                    "yearlyincomelevel": sample_nullable(20, 100),
                    "cnty_cd": sample_nullable(9, 30),
                }
                for _ in range(40)
            ]
        ),
        "score_requests": requests,
        "score_responses": add_duplicates(
            [{"response_id": i, **response} for i, response in enumerate(responses)]
        ),
    }
