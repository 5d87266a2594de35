"""Small edge-case test tables. All values, including the malformed lines, are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from creditloom.loans import APPLICATION_SCHEMA, EVENT_SCHEMA, SCORE_LOG_SCHEMA

EDGE_CASE_STRINGS = [
    None,
    None,
    "",
    " ",
    "NA",
    "NaN",
    "null",
    "yes",
    "Yes ",
    "\u00a0No",
    "Ｍale",
    "urban",
    "a,b",
    'say "no"',
    '"',
    "back\\slash\\",
    "it's",
    "${env:HOME}",
    "two\nlines",
    "cr\rlf\r\n",
    "#first",
    "a.b`c",
    "\U0001f600",
    "\uffee",
    "long " * 3000,
]
EDGE_CASE_NUMBERS = [None, None, nan, inf, -inf, 0.0, -0.0, -7.25, 0.1, 2.0]
HEADER = ",".join(APPLICATION_SCHEMA.names)
VALID_LINE = "LN1,Male,Yes,3+,Graduate,No,5000,0,120,360.0,1,Urban,Y"
MALFORMED_LINES = {
    'LN2,"Male,Yes,0,Graduate,No,5000,0,120,360,1,Urban,Y': "bad_quoting",
    'LN3,Ma"le,Yes,0,Graduate,No,5000,0,120,360,1,Urban,Y': "bad_quoting",
    'LN4,"Male"x,Yes,0,Graduate,No,5000,0,120,360,1,Urban,Y': "bad_quoting",
    'LN5, "Male",Yes,0,Graduate,No,5000,0,120,360,1,Urban,Y': "bad_quoting",
    "LN6,Male,Yes,0,Graduate,No,5000,0,120,360,1,Urban": "wrong_field_count",
    "LN7,Male,Yes,0,Graduate,No,5000,0,120,360,1,Urban,Y,": "wrong_field_count",
    " ": "wrong_field_count",
    '"NA",Male,Yes,0,Graduate,No,5000,0,120,360,1,Urban,Y': "missing_id",
    "LN8,Male,Yes,0,Graduate,No,5000.0,0,120,360,1,Urban,Y": "bad_number:applicant_income",
    "LN9,Male,Yes,0,Graduate,No,1234567890123456789,0,120,360,1,Urban,Y": "bad_number:applicant_income",
    HEADER: "bad_number:applicant_income",
    "LN10,Male,Yes,0,Graduate,No,5000,1e3,120,360,1,Urban,Y": "bad_number:coapplicant_income",
    "LN11,Male,Yes,0,Graduate,No,5000,0,135k,360,1,Urban,Y": "bad_number:loan_amount",
    "LN12,Male,Yes,0,Graduate,No,5000,0,120,360.,1,Urban,Y": "bad_number:loan_amount_term",
    "LN13,Male,Yes,0,Graduate,No,5000,0,120,360, 1,Urban,Y": "bad_number:credit_history",
    "LN14,Male,Yes,0,Graduate,No,5000,0,120,360,١,Urban,Y": "bad_number:credit_history",
    "LN15,Male,Yes,0,Graduate,No,5000,0,120,360,1\u2028,Urban,Y": "bad_number:credit_history",
}
EDGE_CASE_VALID_LINES = [
    '"LN20","Male","","3+","#N/A N/A","a, ""b"" \\","-5","NULL","1.#IND","0","1"," Urban ",""',
    "LN21,,,,,,,,,,,,",
    f'LN22,na,None,4,大专,"{'x"",' * 4000}",123456789012345678,-0.5,007,6,nan,Coastal\r,y',
]

LINE_SCHEMA = pa.schema(
    {
        "file_name": "string",
        "line_no": "int64",
        "dataset": "string",
        "line_text": "string",
    }
)
RUN_SCHEMA = pa.schema(
    {
        "run_id": pa.int64(),
        "study_id": pa.int64(),
        "model_name": pa.string(),
        "run_kind": pa.string(),
        "strategy": pa.string(),
        "candidate": pa.int32(),
        "fold": pa.int32(),
    }
)
SCHEMAS = {
    "loan_train": to_arrow_schema(APPLICATION_SCHEMA),
    "loan_test": to_arrow_schema(APPLICATION_SCHEMA[:-1]),
    "loan_feed": to_arrow_schema(EVENT_SCHEMA),
    "loan_csv_lines": LINE_SCHEMA,
    "model_runs": RUN_SCHEMA,
    "model_scores": to_arrow_schema(SCORE_LOG_SCHEMA),
}


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write each named table as a Parquet file and return the data directory path."""
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, SCHEMAS[name]), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_application(loan_id: str, **overrides) -> dict:
    """Build a valid, approved application with optional field overrides."""
    defaults = [
        loan_id,
        "Male",
        "Yes",
        "0",
        "Graduate",
        "No",
        4000,
        1000.0,
        180.0,
        360.0,
        1.0,
        "Urban",
        "Y",
    ]
    return dict(zip(APPLICATION_SCHEMA.names, defaults)) | overrides


def make_applications(**columns: list) -> list[dict]:
    """Build applications with sequential IDs, using default values for all but the given columns."""
    return [
        make_application(f"A{i}", **dict(zip(columns, values)))
        for i, values in enumerate(zip(*columns.values()))
    ]


def _make_dirty_application(loan_id: str | None, rng: random.Random) -> dict:
    if rng.random() < 1 / 3:
        return make_application(loan_id, loan_status=rng.choice("YNN"))

    def sample_value(valid_values: list, edge_cases: list):
        return rng.choice(edge_cases if rng.random() < 0.15 else valid_values)

    return make_application(
        loan_id,
        gender=sample_value(["Male", "Female", "Female", "Female"], EDGE_CASE_STRINGS),
        married=sample_value(["Yes", "No"], EDGE_CASE_STRINGS),
        dependents=sample_value(["0", "1", "2", "3+"], EDGE_CASE_STRINGS),
        education=sample_value(["Graduate", "Not Graduate"], EDGE_CASE_STRINGS),
        self_employed=sample_value(["Yes", "No"], EDGE_CASE_STRINGS),
        applicant_income=sample_value(
            [int(rng.lognormvariate(8, 1))], [None, 0, -1, -300, 10**9]
        ),
        coapplicant_income=sample_value(
            [0.0, rng.lognormvariate(7, 1)], EDGE_CASE_NUMBERS
        ),
        loan_amount=sample_value(
            [round(rng.lognormvariate(5, 0.5))], EDGE_CASE_NUMBERS
        ),
        loan_amount_term=sample_value([360.0, 360.0, 180.0, 6.0], EDGE_CASE_NUMBERS),
        credit_history=sample_value([0.0, 1.0, 1.0], EDGE_CASE_NUMBERS),
        property_area=sample_value(["Rural", "Semiurban", "Urban"], EDGE_CASE_STRINGS),
        loan_status=sample_value(["Y", "Y", "Y", "Y", "N"], [None, "y", "N ", ""]),
    )


def _make_events(rng: random.Random) -> list[dict]:
    midnight = datetime(2025, 3, 3, tzinfo=UTC)
    timestamps = [
        midnight + timedelta(days=day, seconds=second)
        for day in (-30_000, 0, 1, 9)
        for second in (-1, 0, 50_000)
    ]
    events = [
        _make_dirty_application(
            rng.choice(["T1", None, f"T{rng.randrange(160)}", f"F{rng.randrange(60)}"]),
            rng,
        )
        | {
            "event_id": event_id,
            "event_time": rng.choice([None, *timestamps]),
            "received_at": rng.choice(timestamps),
            "branch_id": rng.choice([None, 1, 1, 2, event_id]),
        }
        for event_id in range(-5, 250)
    ]
    events_with_duplicates = events + rng.sample(events, 20) + events[7:8] * 120
    rng.shuffle(events_with_duplicates)
    return events_with_duplicates


def _make_raw_lines() -> list[dict]:
    files = {
        ("mixed.csv", "train"): [
            HEADER,
            VALID_LINE,
            VALID_LINE,
            "",
            *MALFORMED_LINES,
            *EDGE_CASE_VALID_LINES,
            "",
        ],
        ("open 100%+.csv", "test"): [HEADER[:-12], VALID_LINE[:-2], VALID_LINE],
        ("_header only.csv", "train"): [HEADER],
        ("blank header.csv", "other"): ["", VALID_LINE[:-2]],
        ("record as header.csv", "train"): [VALID_LINE, VALID_LINE],
        ("bad header.csv", "train"): ['"a,b', "1,2"],
        ("a/types.part-1", "train"): [
            'a,"b ""x""",,a,e',
            "1,1,NA,1,1",
            '-2,2.5,,"",x',
            "3,4",
        ],
        ("no header.csv", "train"): [None, VALID_LINE],
    }
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "dataset": dataset,
            "line_text": line,
        }
        for (file_name, dataset), lines in files.items()
        for line_no, line in reversed(list(enumerate(lines, start=1)))
        if line is not None
    ]


def _make_runs_and_scores(
    loan_ids: list[str], rng: random.Random
) -> tuple[list[dict], list[dict]]:
    run_configs = [("baseline", "class_weight", None)] * 5 + [
        ("tuning", "class_weight", candidate) for candidate in (1, 2, None)
    ] * 5
    run_configs += [
        ("holdout", "class_weight", None),
        ("imbalance", "class_weight", 7),
        ("imbalance", "smote", None),
    ] * 2
    model_names = ("other", "boosted_trees", "logistic_regression")
    run_rows = [
        (study_id, name, *config)
        for study_id in (1, 2, 3)
        for name in model_names
        for config in run_configs
    ]
    runs = [
        dict(zip(RUN_SCHEMA.names, (run_id, *run)))
        for run_id, run in enumerate(run_rows)
    ]

    def make_score_log(run_id: int, rows: list[tuple]) -> list[dict]:
        sampled_ids = [
            rng.choice([loan_ids[0], loan_ids[0], rng.choice(loan_ids), "unknown"])
            for _ in rows
        ]
        return [
            dict(zip(SCORE_LOG_SCHEMA.names, (run_id, loan_id, *row)))
            for loan_id, row in zip(sampled_ids, rows)
        ]

    def sample_predictions(n_rows: int) -> list[tuple]:
        edge_cases = [None, nan, -1.0, inf, 1.5, 0.0, -0.0, 0.5, 0.5, 1.0]
        scores = [
            rng.choice([rng.random(), round(rng.random(), 1), rng.choice(edge_cases)])
            for _ in range(n_rows)
        ]
        return [(rng.choice([0, 0, 0, 1, 1, 1, 1, 2, None]), score) for score in scores]

    tied_predictions = sample_predictions(30)
    scores = []
    for run in runs:
        scores += make_score_log(
            run["run_id"],
            (
                tied_predictions
                if run["study_id"] == 3
                else sample_predictions(rng.choice([2] + [25] * 12))
            ),
        )
    scores += make_score_log(1000, [(rng.randrange(2), 0.25) for _ in range(2500)])
    scores += make_score_log(
        1001, [(int(rng.random() < i / 300), 0.7 + i * 1e-9) for i in range(300)]
    )
    scores += (
        make_score_log(1002, [(1, 0.2), (1, 0.9)])
        + make_score_log(1003, [(0, 0.2), (0, 0.9)])
        + make_score_log(1004, [(1, nan)])
    )
    return runs, scores


def write_edge_case_tables(data_dir: Path) -> None:
    """Write all six tables with skewed data: a third of applications share features and a third of events are duplicates."""
    rng = random.Random(7)
    loan_ids = [f"L{i}" for i in range(400)] + [
        "",
        " ",
        "é",
        "it's",
        "\U0001f600",
        "\uffee",
        'a,"b"\n',
    ]
    runs, scores = _make_runs_and_scores(loan_ids, rng)
    write_tables(
        data_dir,
        loan_train=[_make_dirty_application(loan_id, rng) for loan_id in loan_ids],
        loan_test=[_make_dirty_application(f"T{i}", rng) for i in range(150)],
        loan_feed=_make_events(rng),
        loan_csv_lines=_make_raw_lines(),
        model_runs=runs,
        model_scores=scores,
    )
