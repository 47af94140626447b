"""Extend the small test tables with synthetic edge-case rows that are likely to break a job."""

import math
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.rows import (
    EMPTY_CLAIM,
    claim,
    make_decision,
    timestamp_at_hour,
    version,
)

EDGE_CASE_FIELDS = [
    EMPTY_CLAIM,
    {"total_billed": math.nan, "expected_payment": math.nan},
    {"expected_payment": 0.0, "num_procedures": 0, "num_diagnoses": 0},
    {"expected_payment": -0.00001, "payer_id": "ZERO-DIVISOR"},
    {"expected_payment": -1.0, "total_billed": -7.0, "days_to_submit": -1},
    {"expected_payment": None, "total_billed": 5000.0},
    {"total_billed": 225.0, "expected_payment": 100.0},
    {"total_billed": 245.0, "expected_payment": 100.0},
    {"total_billed": 1_234_567.125, "expected_payment": 0.5},
    {
        "num_procedures": 2**31 - 1,
        "num_diagnoses": 2**31 - 1,
        "days_to_submit": 2**31 - 1,
    },
    *({"days_to_submit": days} for days in (0, 30, 31, 45, 46, 60, 61)),
    {"payer_id": "nan", "payer_type": "nan", "visit_type": None},
    {"payer_id": "", "payer_type": " ", "visit_type": "a.b`c", "service_month": ""},
    {"payer_id": '"', "payer_type": 'say "hi", ok', "visit_type": "back\\slash\\"},
    {
        "payer_type": "two\nlines",
        "visit_type": "cr\r\nlf",
        "service_month": "lone\rreturn",
    },
    {"payer_id": "#first", "payer_type": "\U0001f3e5", "visit_type": "Ａ"},
    {"payer_id": '""', "payer_type": "Ａ", "visit_type": "é", "service_month": "NULL"},
    {"service_month": "2024-03\n"},
    {"service_month": "0000-1", "is_in_network": None},
    {"service_month": "２０２４-03", "missing_documentation_flag": None},
]
HOT_CLAIM_DUPLICATE_COUNT = 700

EDGE_CASE_CSV_LINES = {
    "history/odd.csv": [
        '"is_denied",claim_id,total_billed,days_to_submit,note,denial_reason\r',
        '1,A,-1.50,003.000,,"a ""quoted"", reason"\r',
        '"0"," B ",NA,"N/A",null,""',
        f'1,LONG,1,1,"{"x," * 20_000}","{'""' * 20_000}"',
        "",
        "\r",
        "\r\r",
        '1,"C,1,1,,',
        '1,D"E,1,1,,',
        '1,"F"G,1,1,,',
        "1,H,1,1,",
        "1,I,1,1,,,",
        "1,J,1e3,1,,",
        "1,K,1.,1,,",
        "1,L, 1,1,,",
        "1,M,1,3.5,,",
        "1,N,1,2147483648,,",
        "1,O,1,-2147483648.0,,",
        "1,P,+1,1,,",
        "1,NULL,1,1,,",
        "x,,1,1,,",
        "is_denied,claim_id,total_billed,days_to_submit,note,denial_reason",
    ],
    "current/broken_header.csv": ['claim_id,"payer_id', "Q,P1"],
    "current/only_header.csv": ["claim_id,NA"],
}


def write_edge_case_tables(source_dir: Path, output_dir: Path) -> None:
    history = [
        claim(f"ODD-{split}-{label}-{n}", **fields, split=split, is_denied=label)
        | {"denial_reason": fields.get("payer_type") if label else None}
        for split in ("train", "validation", "test", "Train")
        for label in (0, 1)
        for n, fields in enumerate(EDGE_CASE_FIELDS)
    ]
    history += [claim("HOT-TRAIN")] * HOT_CLAIM_DUPLICATE_COUNT
    history += [claim("HOT-DENIED", is_denied=1)] * 60
    history += [
        claim(f"HOT-{s}", split=s, is_denied=1) for s in ("validation", "test")
    ] * 50
    current = [
        claim(f"ODD-NEW-{n}", **fields) for n, fields in enumerate(EDGE_CASE_FIELDS)
    ]
    current.append(claim("HOT-TRAIN", payer_id="ALSO-IN-HISTORY"))

    model_names = ("depthboost_tuned", "forest_tuned", "forest_base_v2")
    claims_to_score = [
        row for row in history + current if row["claim_id"] != "HOT-TRAIN"
    ]
    scores = [
        {
            "claim_id": row["claim_id"],
            "model_name": name,
            "score": len(row["claim_id"]) % 5 / 4,
        }
        for row in claims_to_score
        for name in model_names
    ]
    scores += [
        {"claim_id": "ODD-test-0-0", "model_name": "accepted_only", "score": 0.5}
    ]
    scores += [
        {"claim_id": "HOT-validation", "model_name": "validation_only", "score": 0.0}
    ]

    feed = [
        version(9000 + n, f"ODD-NEW-{n}", n, **fields)
        for n, fields in enumerate(EDGE_CASE_FIELDS)
    ]
    feed += [version(9100 + n, "HOT-FEED", n % 7, days_to_submit=n) for n in range(200)]
    feed += [
        version(9400, "UNTIMED", None, is_in_network=0),
        version(9401, None, 1),
        version(9402, "A-DAY-LATE", 23.5, received_at=timestamp_at_hour(47.5)),
        version(9403, "LATER-STILL", 24, received_at=timestamp_at_hour(48.000001)),
    ] * 2

    decisions = [
        make_decision(9000, "HOT-TRAIN", 1, 1),
        make_decision(9001, "HOT-TRAIN", 2, None),
        make_decision(9002, "HOT-DENIED", None, 0),
        make_decision(9003, "ODD-NEW-0", 5, 0),
        make_decision(9004, "ODD-NEW-0", 5, 1),
        make_decision(9005, "ODD-NEW-1", 1, 1),
        make_decision(9006, "ODD-NEW-1", None, 0),
        make_decision(9007, "NOBODY", 1, 1),
    ] * 2

    csv_lines = [
        {"file_name": file_name, "line_no": line_no, "raw_line": raw_line}
        for file_name, raw_lines in EDGE_CASE_CSV_LINES.items()
        for line_no, raw_line in enumerate(raw_lines, start=1)
    ]
    csv_lines.append(
        {"file_name": "history/no_header.csv", "line_no": 2, "raw_line": "R"}
    )

    extra_rows_by_table = {
        "claims_history": history,
        "current_claims": current,
        "model_scores": scores,
        "claim_feed": feed,
        "claim_decisions": decisions,
        "claim_csv_lines": csv_lines,
        "saved_trees": [],
    }
    for name, rows in extra_rows_by_table.items():
        source_table = pq.read_table(source_dir / f"{name}.parquet")
        combined_table = pa.concat_tables(
            [source_table, pa.Table.from_pylist(rows, source_table.schema)]
        )
        pq.write_table(combined_table, output_dir / f"{name}.parquet")
