"""A small extract of edge-case rows. All names, numbers and malformed text are synthetic."""

import json
import random
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from feedworks import FeedConfig
from feedworks.jobs.extract import SCHEMAS, VENDOR_COLUMNS, table_path
from feedworks.runtime import create_local_df
from tests.samples import (
    CUSTOMERS_DOCUMENT,
    POLICIES_DOCUMENT,
    SALES_DOCUMENT,
    make_control_df,
    make_mapping_document,
)

EDGE_CASE_SOURCES = ["Velmora_CRM", "", "o'k ${x}/=%+é"]
SOURCES = ["velmora_crm"] * 4 + ["tarnwick_life", "ostrela_auto", *EDGE_CASE_SOURCES]
VALID_CODES = [f"C{number}" for number in range(4, 30)]
SIMILAR_NAMES = ["Ann O'Neil", "ann oneill", "Anne Neil"]

COLUMN_VALUES = {
    "cust_id": [None, "", "???", " C1 ", "c#1", "C1", "\tC2", "İ3", *VALID_CODES],
    "cust_name": [None, "", "  ", "李", *SIMILAR_NAMES, 'Jo "X", Jr', "a", "b"],
    "phone": [
        None,
        "n/a",
        "000-000-0000",
        "123",
        *(f"({n}) 555-0100" for n in range(400)),
    ],
    "postal": [
        None,
        "00000",
        " k1a 0b1 ",
        "K1A0B1",
        "02139-4307",
        "#12",
        "\N{NO-BREAK SPACE}",
    ],
    "policy_id": [None, "", "P1", " p1", "P#1", "P2", "P3", "P4", "P9"],
    "product_id": [None, "A", "B"],
    "start_date": [
        None,
        "2024-1-2",
        "\t2024-01-02\t",
        "2024-01-02T23:30:00-05:00",
        "2024-02-30",
        "01/02/2024",
        "1500-06-01",
        "2024-01-02x",
    ],
    "prod_id": [None, "", "!!", "A", " a", "B", "C"],
    "sub_category": [None, "", "Pet Care", "pet care", "Café", "Home & Contents"],
    "sales_amt": [
        *(
            None,
            "",
            "$",
            "NaN",
            "-Infinity",
            "-0",
            "0",
            "(45.00)",
            "€9",
            "1.234,56",
            ".5",
            "5.",
        ),
        *("$1,200.50", "1200.5", " $ 7.10 ", "-$3", "1e3", "+2", "٣"),
    ],
    "transaction_date": [
        *(
            None,
            "",
            "pending",
            "now",
            "2024-02-30",
            "2024-06-01 25:00:00",
            "06/01/2024",
        ),
        *(
            "2024-06-01",
            "2024-6-1 0:0",
            "2024-06-01T02:00:00+02:00",
            " 2024-05-31T23:59:59Z\t",
        ),
        *("2024-03-10 02:30:00", "2024-11-03 01:30:00", "2024-06-30 23:59:59.9999999"),
        *(
            "1969-12-31 23:59:59.5",
            "2024-10-27 02:30:00",
            "9999-12-31",
            "0001-01-03 00:00",
        ),
    ],
    "qty": [None, "", "007", " 2 ", "+4", "-1", "1", "2.5", "1,000", "4000000000"],
    "auto_renew": [None, "", " YES ", "n", "0", "on", "y\t"],
    "notes": [None, "", "# 12", "😀 ok", 'long, "quoted" ' * 1500],
}

HEADER = ",".join(VENDOR_COLUMNS)


def write_edge_case_extract(
    spark: SparkSession, output_dir: str, seed: int = 7
) -> None:
    """Write every table of the edge-case extract to ``output_dir`` as Parquet."""
    rng = random.Random(seed)
    tables = {
        "carrier_feed": _generate_carrier_feed(rng),
        "landing_lines": _generate_landing_lines(rng),
        "broker_feed": _generate_broker_feed(rng),
        "policy_changes": _generate_policy_changes(rng),
        "prior_customers": _generate_prior_customers(rng),
        "control_overrides": _OVERRIDES,
        "mapping_files": _MAPPING_FILES.items(),
        "hourly_lines": _generate_hourly_lines(rng),
        "hourly_mappings": _HOURLY_MAPPINGS.items(),
    }
    dfs = {
        name: create_local_df(spark, rows, SCHEMAS[name])
        for name, rows in tables.items()
    }
    dfs["control_table"] = make_control_df(spark, *_CONTROL_ROWS)
    dfs["hourly_control"] = make_control_df(spark, *_HOURLY_CONTROL_ROWS)
    for name, df in dfs.items():
        pq.write_table(df.toArrow(), table_path(output_dir, name))


def _random_boundary_timestamp(rng: random.Random) -> datetime:
    """Return a timestamp at or near the start of a month, where the jobs' cutoffs fall."""
    offset = rng.choice(
        [timedelta(0), timedelta(microseconds=-1), timedelta(days=2, hours=5)]
    )
    return datetime(2024, rng.choice([1, 4, 6, 7, 9, 10, 11]), 1, tzinfo=UTC) + offset


def _generate_carrier_feed(rng: random.Random) -> list[tuple]:
    rows = [
        (
            row_id,
            rng.choice(SOURCES),
            _random_boundary_timestamp(rng),
            *map(rng.choice, COLUMN_VALUES.values()),
        )
        for row_id in range(-5, 500)
    ]
    amount_index = 3 + VENDOR_COLUMNS.index("sales_amt")
    base_row = next(row for row in rows if row[1] == "ostrela_auto")
    rows.append(
        (2**62, *base_row[1:amount_index], "Infinity", *base_row[amount_index + 1 :])
    )
    return rng.sample(rows + rows[:40], len(rows) + 40)


def _generate_landing_lines(rng: random.Random) -> list[tuple]:
    def generate_field(name: str) -> str:
        value = rng.choice(COLUMN_VALUES[name]) or ""
        needs_quotes = "," in value or '"' in value or rng.random() < 0.1
        return '"' + value.replace('"', '\\"') + '"' if needs_quotes else value

    def generate_records(count: int, columns=VENDOR_COLUMNS) -> list[str]:
        return [",".join(map(generate_field, columns)) for _ in range(count)]

    base_lines = [
        "",
        "  ",
        HEADER,
        *generate_records(20),
        HEADER,
        "short,line",
        "," * 20,
        "#x",
        "",
        "short,line",
    ]
    drifted_columns = ["postal", "cust_id", "cust_name", "postal", "qty"]
    lines_by_file = {
        "velmora_crm/a 1+%20.csv": base_lines,
        "velmora_crm/b [copy].csv": base_lines,
        "velmora_crm/c.csv": [HEADER],
        "velmora_crm/d.csv": ["", " "],
        "velmora_crm/é.csv": [
            ",".join(VENDOR_COLUMNS[::-1]),
            *generate_records(9, VENDOR_COLUMNS[::-1]),
        ],
        "velmora_crm/f.csv": [
            "Postal,cust_id,,qty,qty",
            *generate_records(5, drifted_columns),
        ],
        "velmora_crm/old/a.csv": base_lines,
        "tarnwick_life/a.csv": base_lines,
        "tarnwick_life/b.csv": [
            'Postal,CUST.ID,"agent,code",postal,file_path',
            *generate_records(6, drifted_columns),
        ],
        "ostrela_auto/abba.csv": ["cust_id", "a", "b", "b", "a"],
        "ostrela_auto/baab.csv": ["cust_id", "b", "a", "a", "b"],
        "newcomer/a.csv": [
            'Acct No.,"Tel, Home"',
            *generate_records(60, ["cust_id", "phone"]),
        ],
        "velmora_crm/_hidden.csv": [HEADER, "\t", "C7"],
        "velmora_crm/.dotted.csv": [HEADER, "C8"],
    }
    return [
        (
            f"/landing/{name}",
            3 * line_index + 1,
            text,
            datetime(2025, 1, 6 - file_index % 5, tzinfo=UTC),
        )
        for file_index, (name, lines) in enumerate(lines_by_file.items())
        for line_index, text in rng.sample(list(enumerate(lines)), len(lines))
    ]


def _generate_hourly_lines(rng: random.Random) -> list[tuple]:
    """Generate hourly export lines whose sequence numbers include ties and grow by a digit.

    No export arrives before the second quarter.
    """
    lines = []
    for month, seq_nos in [
        (4, ["8", "9", "010", " 10 ", "x", ""]),
        (8, ["10", "99", "100"] * 9),
    ]:
        records = [
            f"{seq_no},{rng.choice(['C1', 'c#1', 'C2'])},{rng.choice(['$9', '10', '', 'x'])}"
            for seq_no in seq_nos
        ]
        landed_at = datetime(2024, month, 1, tzinfo=UTC)
        for line in enumerate(["seq_no,cust_id,sales_amt", *records], 1):
            lines.append((f"/landing/kiosk/{month}.csv", *line, landed_at))
    return lines


def _generate_broker_feed(rng: random.Random) -> list[tuple]:
    def generate_booking() -> tuple:
        string_columns = (
            "cust_id",
            "cust_name",
            "phone",
            "postal",
            "prod_id",
            "sub_category",
        )
        value_pools = [
            [None, 1, 2],
            *(COLUMN_VALUES[name] for name in string_columns),
            [None, float("nan"), -1.5, 10.0],
            [None, 0, 3],
            [None, "", " EUR"],
            [None, datetime(2024, 11, 3, 8, 30, 0, 1, tzinfo=UTC)],
            [None, True, False],
            [None, [], ["b", None, "a"]],
            [None, {"code": None, "office": None}, {"code": " x ", "office": ""}],
        ]
        return tuple(map(rng.choice, value_pools))

    return [generate_booking() for _ in range(120)] + [(None,) * 14] * 2


def _generate_policy_changes(rng: random.Random) -> list[tuple]:
    return [
        (
            change_id,
            rng.choice(
                [*COLUMN_VALUES["policy_id"][:-1], *(f"Q{n}" for n in range(20))]
            ),
            rng.choice([None, "", " C1 ", "stranger", "old"]),
            rng.choice([None, "A ", ""]),
            rng.choice([None, date(2020, 2, 29)]),
            rng.choice([None, Decimal("9999999999.99"), Decimal("-0.01")]),
            rng.choice([None, True, False]),
            rng.choice(
                [None, _random_boundary_timestamp(rng), _random_boundary_timestamp(rng)]
            ),
            _random_boundary_timestamp(rng),
        )
        for change_id in rng.sample(range(-50, 5000), 150)
    ]


def _generate_prior_customers(rng: random.Random) -> list[tuple]:
    return [
        (
            customer_id,
            rng.choice([None, "a", "a", "a"]),
            rng.choice([None, "", ""]),
            "K1A0B1",
            source_name,
            datetime(2023, month, 1, tzinfo=UTC)
            + timedelta(days=rng.choice([0, 0, 40])),
            f"{run_id} {source_index}".strip(),
        )
        for source_index, source_name in enumerate([*dict.fromkeys(SOURCES), "retired"])
        for run_id, month in [("z", 1), ("Run#1/a=b", 2), ("007", 2), ("", 3)]
        for customer_id in rng.sample([None, "", "c1", "C1", "c4", "c5", "old"], 5)
    ]


def _make_feed_config(
    source_name: str | None, entity_name: str | None, **overrides
) -> FeedConfig:
    defaults = {
        "source_type": "csv",
        "source_path": f"/landing/{source_name}/",
        "load_type": "full",
        "mapping_config_path": "/mappings/shared",
        "schedule_type": "daily",
        "config_version": "v2",
        "data_quality_threshold": 0.5,
    }
    return FeedConfig(source_name, entity_name, **defaults | overrides)


_CRM_MAPPING_SETTINGS = {
    "mapping_config_path": "/mappings/velmora_crm/",
    "config_version": "v010-2",
}

_CONTROL_ROWS = [
    _make_feed_config(
        "velmora_crm",
        " customers\t",
        **_CRM_MAPPING_SETTINGS,
        transformation_module="mask_contacts",
    ),
    _make_feed_config("velmora_crm", "customers", config_version="v9"),
    _make_feed_config(
        "velmora_crm", "customers", config_version="v11", active_flag=None
    ),
    _make_feed_config(
        "velmora_crm",
        "sales_transactions",
        **_CRM_MAPPING_SETTINGS,
        source_path=" /landing/velmora_crm ",
    ),
    _make_feed_config(
        "velmora_crm", "sales_transactions", config_version=None, source_path=None
    ),
    _make_feed_config(
        "velmora_crm", "claims", **_CRM_MAPPING_SETTINGS, data_quality_threshold=None
    ),
    _make_feed_config("velmora_crm", " ", config_version="v99"),
    _make_feed_config(
        "Velmora_CRM", "customers", source_path="/landing/velmora_crm/d.csv"
    ),
    _make_feed_config(
        "Velmora_CRM", "sales_transactions", data_quality_threshold=float("nan")
    ),
    _make_feed_config(
        "tarnwick_life",
        "customers",
        transformation_module=" ",
        target_table=" raw.Life ",
    ),
    _make_feed_config(
        "tarnwick_life", "policies", source_path="/landing/tarnwick_life/b.csv"
    ),
    _make_feed_config(
        "tarnwick_life",
        "sales_transactions",
        load_type=" FULL ",
        data_quality_threshold=0.99,
    ),
    _make_feed_config(
        "ostrela_auto",
        "customers",
        source_type=" CSV ",
        transformation_module="Mask_Contacts",
    ),
    _make_feed_config("", "customers", source_path="/landing/ostrela_auto/abba.csv"),
    _make_feed_config(
        "o'k ${x}/=%+é", "customers", source_path="/landing/tarnwick_life"
    ),
    _make_feed_config(
        "wrong_format",
        "customers",
        source_type="parquet",
        source_path="/landing/velmora_crm",
    ),
    _make_feed_config(
        "only_folders", "customers", source_path="/landing", mapping_config_path=""
    ),
    _make_feed_config(
        "no_type",
        None,
        source_type=None,
        load_type="Incremental",
        mapping_config_path=" ",
    ),
    _make_feed_config("retired", "customers", active_flag=False),
    _make_feed_config(None, "customers", data_quality_threshold=-0.1),
    _make_feed_config("sundrel_broker", "sales_transactions", source_type="Parquet"),
    _make_feed_config(
        "brenmoor_db",
        "policies",
        source_type="db",
        load_type="INCREMENTAL",
        watermark_column="updated_at",
        last_processed_value="2024-06-30 23:59:59.999999",
    ),
]

_HOURLY_CONTROL_ROWS = [
    _make_feed_config(
        source_name,
        entity_name,
        load_type=" Incremental",
        schedule_type="HOURLY",
        mapping_config_path=f"/mappings/{source_name}/{entity_name}.json",
        **settings,
    )
    for source_name, settings in {
        "kiosk": {"watermark_column": "seq_no", "last_processed_value": "9"},
        "database": {"watermark_column": "updated_at", "source_type": "db"},
    }.items()
    for entity_name in ("customers", "unmapped")
]

_HOURLY_MAPPINGS = {
    f"/mappings/{source_name}/customers.json": json.dumps(
        make_mapping_document(
            "customers",
            {"cust_id": "customer_id", amount_column: "premium"},
            data_types={"customer_id": "string", "premium": "decimal(12,2)"},
            primary_keys=["customer_id"],
            semantic_types={"premium": "currency"},
        )
    )
    for source_name, amount_column in [("kiosk", "sales_amt"), ("database", "premium")]
}

_OVERRIDES = [
    (3, "dev", "velmora_crm", "customers", "/second/", "/first.json"),
    (-1, "dev", "velmora_crm", None, "", None),
    (-2, "prod", "velmora_crm", None, "/prod/", None),
    (4, "dev", None, "customers", "/nobody/", "/nobody.json"),
    (5, "dev", "no_type", None, None, "/nothing.json"),
]

_MAPPING_FILES = {
    "/mappings/shared/customers.json": json.dumps(CUSTOMERS_DOCUMENT),
    "/mappings/shared/policies.JSON": json.dumps(POLICIES_DOCUMENT),
    "/mappings/shared/sales.json": json.dumps(SALES_DOCUMENT),
    "/mappings/velmora_crm/customers.json": json.dumps(CUSTOMERS_DOCUMENT),
    "/mappings/velmora_crm/customers [by name].json": json.dumps(
        CUSTOMERS_DOCUMENT | {"primary_keys": ["customer_name", "region"]}
    ),
    "/mappings/velmora_crm/policies.json": json.dumps(
        POLICIES_DOCUMENT
        | {"data_types": POLICIES_DOCUMENT["data_types"] | {"policy_start_date": "STR"}}
    ),
    "/mappings/velmora_crm/sales.json": json.dumps(SALES_DOCUMENT),
    "/mappings/velmora_crm/log.json": json.dumps(
        make_mapping_document(
            "Contact Log",
            {
                "prod_id": "product_id",
                "product_id": "prod_id",
                "qty": "row_id",
                "phone": "a.b `c`",
            },
            data_types={"row_id": "int", "run_id": "string", "prod_id": "varchar"},
            default_values={"row_id": 7, "fee": 1.25, "flag": True, "nothing": None},
            semantic_types={"a.b `c`": "PHONE", "flag": "boolean", "fax": "phone"},
        )
    ),
    "/mappings/velmora_crm/claims.json": json.dumps(
        make_mapping_document("claims", {"CUST_ID": "id"})
    ),
    "/mappings/velmora_crm/twice.json": json.dumps(
        make_mapping_document("t", {"phone": "x", "postal": "x"})
    ),
    "/mappings/velmora_crm/money.json": json.dumps(
        make_mapping_document(
            "quotes", {"sales_amt": "quoted"}, data_types={"quoted": "money"}
        )
    ),
    "/mappings/velmora_crm/nulls.json": json.dumps(dict.fromkeys(CUSTOMERS_DOCUMENT)),
    "/mappings/velmora_crm/partial.json": '{"data_types": {"a": "int"}, "x": {"entity_name": 1}}',
    "/mappings/velmora_crm/two.json": json.dumps(CUSTOMERS_DOCUMENT) + ", {}",
    "/mappings/velmora_crm/trailing.json": json.dumps(CUSTOMERS_DOCUMENT) + "]",
    "/mappings/velmora_crm/quotes.json": "{'entity_name': 'x'}",
    "/mappings/velmora_crm/list.json": "[{}]",
    "/mappings/velmora_crm/cut.json": '{"entity_name": ',
    "/mappings/velmora_crm/empty.json": "",
    "/mappings/velmora_crm/_codes.json": json.dumps(
        make_mapping_document("codes", {"cust_id": "code"})
    ),
    "/mappings/velmora_crm/codes again.json": json.dumps(
        make_mapping_document("codes", {"qty": "other"})
    ),
    "/mappings/velmora_crm/old/customers.json": json.dumps(CUSTOMERS_DOCUMENT),
    "/mappings/velmora_crm/customers.json.bak": json.dumps(CUSTOMERS_DOCUMENT),
}
