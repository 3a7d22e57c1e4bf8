"""Test data for a small hospital and a few sites, consisting mostly of boundary values and dirty rows.

All data is synthetic, including the deliberately corrupted dump lines.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from wardledger.functions.periods import WEEKDAY_NAMES
from wardledger.schemas import BILLING_SCHEMAS, ROW_ID_COLUMNS, SCHEMAS

EDGE_CASE_TIMESTAMPS = [
    datetime.fromisoformat(text)
    for text in (
        "1969-12-31 23:59:59.500000",
        "2017-10-15 00:30:00",
        "2022-12-31 23:59:59",
        "2023-01-16 00:00:00",
        "2023-02-08 00:00:00",
        "2023-02-14 23:59:59.999999",
        "2023-02-15 00:00:00",
        "2024-01-01 00:00:00",
        "2024-01-14 23:59:59.999999",
        "2024-01-15 00:00:00",
        "2024-01-15 11:59:59.999999",
        "2024-01-15 12:00:00",
        "2024-02-12 00:00:00",
        "2024-02-14 12:00:00",
        "2024-02-14 12:00:00.000001",
        "2024-02-14 23:59:59",
        "2024-02-14 23:59:59.250000",
        "2024-02-15 00:00:00",
        "2025-01-01 00:00:00",
    )
]
EDGE_CASE_INTERVALS = [
    timedelta(hours=hours, microseconds=micros)
    for hours in (0, 2, 6, 24, 720, 744)
    for micros in (0, 0, 1)
]
TEXTS = [
    *[
        "Lab",
        "Lab",
        "LAB",
        "Lab ",
        " Lab",
        "Sérum",
        "Se\u0301rum",
        "serum",
        "",
        " ",
        "NULL",
        None,
    ],
    *[
        "a),(b",
        'O\'N, "x"',
        "two\nlines",
        "cr\r\nlf\r",
        "tab\there",
        "back\\slash\\n",
        "\\",
        "nul\0\x1a",
    ],
    *[
        "通訳 🩺",
        "\uffee",
        "VALUES (1);",
        "-- Dump completed",
        "#first",
        "\\N",
        "line\u2028break",
    ],
]
AMOUNTS = [
    None,
    *map(
        Decimal,
        [
            "0",
            "0",
            "0.01",
            "-0.50",
            "500",
            "999.99",
            "1000",
            "1000",
            "1500",
            "-1234.50",
        ],
    ),
]
MAX_AMOUNT = Decimal("9999999999999999.99")
RECEIPT_NUMBERS = [
    None,
    "",
    "  ",
    "é-1",
    "É-1",
    "RA-7 paid late",
    "RA-1\n",
    "Z-0",
    "Z-" + "9" * 18,
    "Z-" + "9" * 19,
]


def billing_tables(seed: int = 1, lines: int = 700) -> dict[str, list[tuple]]:
    """Generate the six billing tables. Patient 1 and service 1 each have about a third of the order lines."""
    rng = random.Random(seed)
    pick = rng.choice

    def random_timestamp() -> datetime | None:
        arbitrary_ts = datetime(2024, 2, 16) - timedelta(
            minutes=rng.randrange(pick([3, 45, 500]) * 24 * 60)
        )
        candidates = [
            None,
            pick(EDGE_CASE_TIMESTAMPS),
            pick(EDGE_CASE_TIMESTAMPS) + pick(EDGE_CASE_INTERVALS),
            arbitrary_ts,
        ]
        return rng.choices(candidates, weights=[1, 5, 7, 9])[0]

    def random_skewed_key(max_key: int) -> int | None:
        return rng.choices([None, 1, rng.randint(-1, max_key)], [1, 8, 15])[0]

    def random_flag() -> int | None:
        return pick([0] * 12 + [1, 2, None])

    def random_receipt_number() -> str | None:
        serial = pick(
            [
                rng.randrange(900),
                2**21 + rng.randrange(-2, 3),
                2**42 + rng.randrange(-200, 200),
            ]
        )
        candidates = [
            pick(RECEIPT_NUMBERS),
            f"RA-{serial:07d}",
            f" r{pick('abcdefg')}-{serial} ",
        ]
        return rng.choices(candidates, weights=[1, 2, 9])[0]

    num_patients = max(lines // 12, 6)
    num_services = min(len(TEXTS), max(lines // 8, 4))
    birthdates = [
        date(2024 - age, 2, day)
        for age in (0, 5, 6, 10, 13, 15, 18, 20, 25, 36, 51)
        for day in (14, 15)
    ]
    birthdates += [None, date(2020, 2, 29), date(1900, 1, 1), date(2031, 5, 9)]
    genders = ["F", "F", "M", "M", "f", "F ", "", "None", None]
    cashiers = ["1", "1", "8", "9", "08", "9 ", "2", "", None]
    price_types = ["standard", "standard", "Standard", "private", "", None]
    orders = [
        (
            random_skewed_key(num_patients + 3),
            random_skewed_key(num_services + 1),
            pick([1, 1, 1, 2, 3, 0, -1, None, 1000]),
            pick(AMOUNTS),
            pick(AMOUNTS),
            random_timestamp(),
            random_timestamp(),
            pick(cashiers),
            random_flag(),
        )
        for _ in range(lines)
    ]
    orders += [
        (
            2,
            2,
            2**31 - 1,
            MAX_AMOUNT,
            -MAX_AMOUNT,
            EDGE_CASE_TIMESTAMPS[9],
            EDGE_CASE_TIMESTAMPS[9],
            "1",
            0,
        )
    ] * 2
    receipts = [
        (
            random_skewed_key(num_patients + 3),
            random_receipt_number(),
            random_timestamp(),
        )
        for _ in range(lines // 2)
    ]
    prices = [
        (
            random_skewed_key(num_services),
            pick(AMOUNTS),
            pick(price_types),
            random_flag(),
        )
        for _ in range(num_services * 3)
    ]
    return {
        "patient": [
            (patient_id, random_flag(), random_timestamp())
            for patient_id in range(-1, num_patients)
        ],
        "person": [
            (person_id, pick(birthdates), pick(genders))
            for person_id in range(num_patients + 2)
            if person_id != 5
        ],
        "services": list(enumerate(rng.sample(TEXTS, num_services))),
        "service_prices": prices + prices[:3],
        "order_entries": orders + orders[: lines // 20],
        "receipts": receipts + receipts[: lines // 20],
    }


def to_sql_literal(value: object) -> str:
    """Format a value as a SQL dump literal."""
    if value is None:
        return "NULL"
    if isinstance(value, (int, Decimal)):
        return str(value)
    escapes = {
        "\\": "\\\\",
        "'": "\\'",
        "\n": "\\n",
        "\r": "\\r",
        "\t": "\\t",
        "\0": "\\0",
        "\x1a": "\\Z",
    }
    return "'" + str(value).translate(str.maketrans(escapes)) + "'"


def create_table_lines(
    table: str, columns: list[str], column_type: str = "text"
) -> list[str]:
    """Build the lines of a CREATE TABLE statement."""
    column_lines = [f"  `{name}` {column_type} DEFAULT NULL," for name in columns]
    return [
        f"CREATE TABLE `{table}` (",
        *column_lines,
        "  PRIMARY KEY (`id`)",
        ") DEFAULT CHARSET=utf8mb4;",
    ]


MALFORMED_LINES = [
    "INSERT INTO `unheard_of` VALUES (1),(2);",
    "INSERT INTO `patient` (`patient_id`) VALUES (1),(2",
    "INSERT INTO `patient` (`patient_id`) VALUES (1), (2);",
    "INSERT INTO `patient` (`patient_id`) VALUES (1),;",
    "INSERT INTO `patient` (`patient_id`) VALUES (1);(2);",
    "INSERT INTO `patient` (`patient_id`) VALUES (1); ",
    "INSERT INTO `patient` (`patient_id`) VALUES (null);",
    "INSERT INTO `patient` (`patient_id`) VALUES ();",
    "INSERT INTO `patient` (`patient_id`) VALUES ('a''b');",
    "INSERT INTO `patient` (`patient_id`,`voided`) VALUES (1,0);",
    "INSERT INTO patient VALUES (1);",
    "INSERT INTO ",
    "insert into `patient` (`patient_id`) values (1);",
    "INSERT INTO `patient` (`voided`, `patient_id`, `voided`, `name`) VALUES "
    "(0,'9\\1','x','n'),(1),('y',92,0,NULL);",
    "INSERT INTO `patient` (`patient_id`, `voided`) VALUES "
    "(1.0,2147483648),(9223372036854775808,' 1'),(007,'');",
    "INSERT INTO `person` (`person_id`, `birthdate`) VALUES "
    "(1,'0000-00-00'),(2,'2023-02-29'),(3,'2024-2-3');",
    "INSERT INTO `receipts` (`payment_stamp`) VALUES "
    "('2024-01-20'),('2024-01-20 24:00:00'),('2024-01-20T10:00:00');",
    "INSERT INTO `service_prices` (`price_id`, `price`) VALUES (1,1.005),(1,10000000000000000),('x','-7.5');",
    "  `stray` int,",
    ")",
    *create_table_lines("wards", ["id", "label", "id"], "int"),
    "INSERT INTO `wards` VALUES (1,'a',2);",
    *create_table_lines(
        "wards", ["label", *[f"bed_{number}" for number in range(600)]]
    ),
    "INSERT INTO `wards` VALUES (1,'a',2);",
]


def _generate_dump(rng: random.Random, tables: dict[str, list[tuple]]) -> list[str]:
    """Generate a site's daily SQL dump, simulating inserts, deletes, updates and schema drift."""
    lines = ["-- SQL dump", "/*!40101 SET NAMES utf8mb4 */;", ""]
    for table, rows in tables.items():
        if rng.random() < 0.05:
            continue
        field_names = BILLING_SCHEMAS[table].names
        records = [
            {ROW_ID_COLUMNS[table]: row_id, **dict(zip(field_names, row))}
            for row_id, row in enumerate(rows)
        ]
        records = [record for record in records if rng.random() < 0.9]
        records += [
            {**rng.choice(records), field_names[-1]: rng.choice(rows)[-1]},
            {**records[0], ROW_ID_COLUMNS[table]: None},
        ]
        columns = [*records[0], *(["note"] if rng.random() < 0.7 else [])]
        if rng.random() < 0.3:
            rng.shuffle(columns)
        lines += create_table_lines(
            table, columns, rng.choice(["text"] * 5 + ["varchar(9)"])
        )
        column_list = (
            f"({', '.join(f'`{name}`' for name in columns)}) "
            if rng.random() < 0.3
            else ""
        )
        tuples = [
            f"({','.join(to_sql_literal(record.get(name, rng.choice(TEXTS))) for name in columns)})"
            for record in records
        ]
        for start in range(0, len(tuples), 25):
            lines.append(
                f"INSERT INTO `{table}` {column_list}VALUES {','.join(tuples[start : start + 25])};"
            )
    return (
        lines
        + (MALFORMED_LINES if rng.random() < 0.2 else [])
        + ["-- Dump completed on some day"]
    )


def generate_backup_tables(seed: int = 2) -> dict[str, list[tuple]]:
    """Generate ``backup_files`` and ``dump_lines`` rows for five sites."""
    rng = random.Random(seed)
    files, lines = [], []

    def add_backup(
        site_id: int, file_name: str, day: int, file_lines: list[str]
    ) -> None:
        files.append(
            (
                len(files) + 1,
                site_id,
                file_name,
                datetime(2024, 2, day, 20),
                sum(map(len, file_lines)),
            )
        )
        lines.extend(
            (len(files), line_number, line)
            for line_number, line in enumerate(file_lines, start=1)
        )

    for site_id in (1, 2, 3):
        tables = billing_tables(seed=site_id, lines=50)
        for day in range(7, 12):
            weekday = WEEKDAY_NAMES[date(2024, 2, day).weekday()]
            add_backup(
                site_id, f"db_backup_{weekday}.sql.gz", day, _generate_dump(rng, tables)
            )
        add_backup(site_id, "Same evening.sql.gz", 10, _generate_dump(rng, tables))
    complete_dump = _generate_dump(rng, tables)
    add_backup(1, "db_backup_Monday.sql.gz", 12, [*complete_dump, ""])
    add_backup(1, "db_backup_Wednesday.sql", 16, complete_dump)
    add_backup(2, "db_backup_Tuesday.sql.gz", 15, [])
    add_backup(
        3,
        "zz_backup_monday.sql.gz",
        12,
        [*complete_dump[:20], "CREATE TABLE `receipts` (", "  `receipt_id` int"],
    )
    add_backup(4, "spare.SQL.GZ", 12, [])
    add_backup(4, "db_backup_Monday.sql.gz.tmp", 12, [])
    add_backup(5, "only_a_comment.sql.gz", 12, ["-- Dump completed"])
    lines.extend(
        (999, line_number, line)
        for line_number, line in enumerate(MALFORMED_LINES, start=1)
    )
    rng.shuffle(lines)
    return {"backup_files": files, "dump_lines": lines}


def generate_all_tables() -> dict[str, list[tuple]]:
    """Generate rows for all eight tables."""
    return billing_tables() | generate_backup_tables()


def write_rows(path: Path, table: str, rows: list[tuple]) -> None:
    """Write rows to a single Parquet file using the table's declared schema."""
    schema = to_arrow_schema(SCHEMAS[table])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema),
        path,
    )


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table to ``data_dir`` and return its path. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(data_dir / f"{table}.parquet", table, tables.get(table, []))
    return str(data_dir)
