"""Generators for small input tables full of edge cases. All names, addresses and malformed lines are synthetic.

Values are drawn from short lists, so ties, duplicates and nulls are common. A hot key has about a third of each table.
"""

import datetime as dt
import json
import math
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
TEXT = pa.string()
DAY = pa.date32()
MOMENT = pa.timestamp("us")
APPLICATION = {
    "id": LONG,
    "code_gender": TEXT,
    "flag_own_car": TEXT,
    "flag_own_realty": TEXT,
    "amt_income_total": pa.float64(),
    "name_income_type": TEXT,
    "days_birth": LONG,
    "occupation_type": TEXT,
}
TABLE_SCHEMAS = {
    "user_responses": {
        "response_id": LONG,
        "fetched_at": MOMENT,
        "http_status": pa.int32(),
        "body": TEXT,
    },
    "usuarios": {
        "id": LONG,
        "nome": TEXT,
        "email": TEXT,
        "idade": LONG,
        "genero": TEXT,
        "telefone": TEXT,
    },
    "empresas": {
        "id": LONG,
        "usuario_id": LONG,
        "nome_empresa": TEXT,
        "cargo": TEXT,
        "departamento": TEXT,
    },
    "payment_deliveries": {"delivery_id": LONG, "run_date": DAY, "arrived_at": MOMENT},
    "payment_lines": {
        "file_id": LONG,
        "line_no": LONG,
        "delivery_id": LONG,
        "line_text": TEXT,
    },
    "payments": {
        "payment_id": LONG,
        "user_id": LONG,
        "amount": pa.decimal128(12, 2),
        "due_date": DAY,
        "paid_at": MOMENT,
        "channel": TEXT,
        "memo": TEXT,
        "run_date": DAY,
    },
    "application_record_local": APPLICATION,
    "application_record_gcp": APPLICATION,
    "application_csv_lines": {
        "file_id": LONG,
        "line_no": LONG,
        "side": TEXT,
        "line_text": TEXT,
    },
}

HOT_ID = 7
# Daylight saving time starts in New York on this Sunday: clocks jump from 02:00 to 03:00.
DST_CHANGE = dt.datetime(2024, 3, 10)

AGES = [None, -1, 0, 25, 39, 40, 41, 999]
GENDERS = [None, "", "female", "FEMALE", "Female", " female", "female\n", "male"]
COMPANIES = [None, "", "  ", "Acme", "ACME", " acme ", "Acme  Labs", "acme labs"]
COMPANIES += ["Acne", "Acmé", "ACMÉ", "\tAcme", "𝒜cme"]
TITLES = [None, "", "Clerk", "CLERK", "Build Engineer"]
DEPARTMENTS = [None, "", "IT", "it", "İT", "IT/Telecom", "Audit"]
DEPARTMENTS += ["Technology", "Engineering", "Sales", "Sales ", "it_2"]
PAYMENT_HEADER = "payment_id,user_id,amount,due_date,paid_at,channel,memo"


def generate_tables(seed):
    """Generate every table as a list of tuples, keyed by table name."""
    rng = random.Random(seed)
    local, gcp = _random_snapshots(rng)
    deliveries, lines = _random_deliveries(rng)
    return {
        "user_responses": _random_responses(rng),
        "usuarios": [
            _random_user(rng, user_id) for user_id in range(-2, 60) if user_id % 9
        ],
        "empresas": [
            (3 * i + 1, _random_user_id(rng), *_random_job(rng)) for i in range(600)
        ],
        "payment_deliveries": deliveries,
        "payment_lines": lines,
        "payments": _random_payments(rng),
        "application_record_local": local,
        "application_record_gcp": gcp,
        "application_csv_lines": _build_export_lines(
            rng, {"local": local, "gcp": gcp, "tape": gcp[:5]}
        ),
    }


def write(folder, tables):
    """Write each table as three Parquet files and return the root path. Omitted tables are written empty."""
    for name, columns in TABLE_SCHEMAS.items():
        (folder / f"{name}.parquet").mkdir()
        records = [dict(zip(columns, row)) for row in tables.get(name, [])]
        random.Random(0).shuffle(records)
        for part in range(3):
            table = pa.Table.from_pylist(records[part::3], pa.schema(columns))
            pq.write_table(table, folder / f"{name}.parquet" / f"part-{part}.parquet")
    return str(folder)


def _random_user_id(rng):
    return HOT_ID if rng.random() < 0.35 else rng.randrange(-2, 70)


def _random_job(rng):
    if rng.random() < 0.5:
        return rng.choice([("Acme", "Clerk", "IT"), (None, None, None)])
    return rng.choice(COMPANIES), rng.choice(TITLES), rng.choice(DEPARTMENTS)


def _random_user(rng, user_id):
    email_no = rng.randrange(40)
    phone_no = rng.randrange(40)
    email = rng.choice(
        [
            None,
            "",
            "nobody",
            f"u{email_no}@mail.example",
            f" U{email_no}@Mail.Example ",
            f"Ü{email_no}@mail.example",
        ]
    )
    phone = rng.choice(
        [None, "none", f"+999 {phone_no}", f"(999) {phone_no}", f"999-{phone_no}٣"]
    )
    return (
        user_id,
        rng.choice(["Ana Dois", "None Dois", ""]),
        email,
        rng.choice(AGES),
        rng.choice(GENDERS),
        phone,
    )


def _random_record(rng):
    _, _, email, age, gender, phone = _random_user(rng, 0)
    record = {
        "id": _random_user_id(rng),
        "firstName": rng.choice(["Ana", None, 'Zé "Z"']),
        "lastName": rng.choice(["Dois", None, ""]),
        "email": email,
        "age": age,
        "gender": gender,
        "phone": phone,
        "company": dict(zip(["name", "title", "department"], _random_job(rng))),
    }
    if rng.random() < 0.3:
        record |= {
            "firstName": "Ana",
            "lastName": "Dois",
            "email": None,
            "age": 39,
            "gender": None,
            "phone": None,
        }
    if rng.random() < 0.2:
        extra_values = [
            1.5,
            True,
            None,
            [],
            [{"hidden": 1}],
            {},
            {"b": {"c": {"d": {"e": None}}}},
            {"b.c": "dotted"},
        ]
        record[rng.choice(["a", "Email", "unused"])] = rng.choice(extra_values)
    return record


def _random_malformed_record(rng):
    record = _random_record(rng)
    target = record["company"] if rng.random() < 0.3 else record
    key = rng.choice(list(target))
    if rng.random() < 0.3:
        del target[key]
    else:
        target[key] = rng.choice([None, "12", 12, 12.0, 2**63, True, [], {}])
    return record if rng.random() < 0.85 else rng.choice([None, 5, "user", [record]])


def _random_responses(rng):
    bodies = []
    for _ in range(160):
        records = [
            (
                _random_malformed_record(rng)
                if rng.random() < 0.12
                else _random_record(rng)
            )
            for _ in range(rng.randrange(8))
        ]
        bodies.append(
            json.dumps(
                {"users": records},
                indent=rng.choice([None, 1]),
                ensure_ascii=rng.random() < 0.5,
            )
        )
    valid_body = json.dumps({"users": [_random_record(rng)]})
    bodies += [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        "[]",
        f"[{valid_body}]",
        "<html></html>",
        "{}",
        f"\n {valid_body} \n",
    ]
    bodies += [
        valid_body[:-3],
        valid_body + valid_body,
        f"{valid_body},{valid_body}",
        f"{valid_body} x",
        f"{valid_body}]",
        f"{valid_body},1]",
    ]
    bodies += [
        json.dumps({key: value})
        for key in ("users", "Users")
        for value in (None, {}, "none", "[]", 0, False)
    ]
    return [
        (
            response_id,
            DST_CHANGE
            + dt.timedelta(
                days=rng.randrange(-3, 3), minutes=rng.choice([0, 150, 1439])
            ),
            (
                rng.choice([200] * 12 + [399, 400, 503, None])
                if response_id < 160
                else 200
            ),
            body,
        )
        for response_id, body in enumerate(bodies)
    ]


def _random_payment(rng):
    paid_at = DST_CHANGE + dt.timedelta(
        days=rng.choice([0, 0, -1, -40]), seconds=300 * rng.randrange(18, 42)
    )
    return (
        HOT_ID if rng.random() < 0.2 else rng.randrange(900),
        None if rng.random() < 0.05 else _random_user_id(rng),
        rng.choice(
            [
                None,
                *map(
                    Decimal, ["10.00"] * 6 + ["0.00", "-5.25", "0.01", "9999999999.99"]
                ),
            ]
        ),
        rng.choice(
            [
                None,
                *[
                    paid_at.date() + dt.timedelta(days=days)
                    for days in (-35, -2, -1, -1, 0, 3)
                ],
            ]
        ),
        None if rng.random() < 0.05 else paid_at,
        rng.choice([None, "card", "CARD", "NA", " slip"]),
        rng.choice([None, "a, b", 'say "hi"', "é", "𝒜", "￮", "x" * 3000]),
    )


def _random_payments(rng):
    payments = []
    for _ in range(1100):
        payment = list(_random_payment(rng))
        if payment[4] and rng.random() < 0.3:
            payment[4] += dt.timedelta(microseconds=rng.choice([1, 999_999]))
        run_date = DST_CHANGE.date() + dt.timedelta(
            days=rng.choice([-2, 1, 2, *rng.choices(range(-50, -4, 3), k=3)])
        )
        payments += [(*payment, run_date)] * rng.choice([1, 1, 1, 2])
    return payments


def _format_csv_line(rng, values, separator):
    def format_field(value):
        text = "" if value is None else str(value)
        should_quote = separator in text or '"' in text or rng.random() < 0.1
        return '"' + text.replace('"', '""') + '"' if should_quote else text

    return separator.join(map(format_field, values))


def _random_payment_line(rng):
    values = list(_random_payment(rng))
    values[0] += rng.choice([0, 700])
    if rng.random() < 0.2:
        edge_values = [
            "",
            " 1",
            "-1",
            "007",
            "1" * 19,
            "１",
            "1,50",
            "1.5",
            "-0.00",
            "12345678901.00",
            "2023-02-29",
        ]
        edge_values += [
            "2024-02-29",
            "2024-2-9",
            "0000-01-01",
            "1500-01-01",
            "2024-03-10 24:00:00",
            "2024-03-10T01:00:00",
        ]
        values[rng.randrange(5)] = rng.choice(edge_values)
    line = _format_csv_line(rng, values, ",")
    malformed_lines = [
        "",
        " ",
        PAYMENT_HEADER,
        line[:20],
        line + ",",
        line + '"',
        '"' + line,
        line.replace(",", ',"a"b', 1),
    ]
    return line if rng.random() < 0.8 else rng.choice(malformed_lines)


def _random_deliveries(rng):
    deliveries, lines, content = [], [], []
    day_offsets = [-2, -2, -1, 0, 0, 0, 1, 2, 2, 4, 5, 5, 6, 7, 8, 9, 9, 10]
    changes = [
        "new",
        "edit",
        "large",
        "new",
        "same",
        "edit",
        "new",
        "new",
        "none",
        "header",
        "new",
        "same",
    ]
    changes += ["same", "none", "large", "new", "twice", "same"]
    for i, (day_offset, change) in enumerate(zip(day_offsets, changes)):
        day_start = DST_CHANGE + dt.timedelta(days=day_offset)
        delay = dt.timedelta(
            seconds=rng.choice([-60, 0, 0.000001, 300, 7200, 7200, 7200.000001, 90000])
        )
        deliveries.append(
            (
                100 - i,
                day_start.date(),
                day_start + delay - dt.timedelta(days=i in (7,)),
            )
        )
        if change in ("new", "large"):
            content = [
                _random_payment_line(rng)
                for _ in range(260 if change == "large" else 40)
            ]
        elif change == "edit":
            content = (
                content[5:]
                + content[-3:]
                + [_random_payment_line(rng) for _ in range(5)]
            )
        elif change == "twice":
            content = content * 2
        if change != "none":
            data_lines = [] if change == "header" else rng.sample(content, len(content))
            for part, file_lines in enumerate(
                [data_lines[:10], data_lines[10:]]
                if rng.random() < 0.5
                else [data_lines]
            ):
                numbered_lines = enumerate([PAYMENT_HEADER, *file_lines], start=1)
                lines += [
                    (2 * i + part, line_no, 100 - i, text)
                    for line_no, text in numbered_lines
                ]
    lines += [(99, line_no, 555, _random_payment_line(rng)) for line_no in (2, 3, 5, 8)]
    return deliveries, lines


def _random_application(rng):
    incomes = [
        None,
        0.0,
        -0.0,
        100.0,
        100.004,
        100.005,
        100.01,
        0.0000005,
        12345678.9,
        1e22,
        math.nan,
        math.inf,
    ]
    return [
        rng.choice([None, "F", "F", "f", "M"]),
        rng.choice([None, "Y", "Y", " Y"]),
        rng.choice([None, "N", "N", ""]),
        rng.choice(incomes),
        rng.choice(
            [None, "Autônomo", "AUTÔNOMO", "Rent; other", "Salaried, part time"]
        ),
        rng.choice([None, -12005, -12005, -9000]),
        rng.choice([None, "", "NULL", "Cook\\baker", 'Fitter "B"', "Packer|loader"]),
    ]


def _random_snapshots(rng):
    local, gcp = [], []
    for i in range(420):
        key = rng.choice([5008790 + i, 5008790 + i, 37 * (i - 200), 5099990 + i])
        key = rng.choices([key, 5008850, None], [30, 9, 2])[0]
        local_values = _random_application(rng)
        gcp_values = list(local_values)
        for column_index in rng.sample(range(7), rng.choice([0, 0, 1, 1, 2])):
            gcp_values[column_index] = _random_application(rng)[column_index]
        local += [(key, *local_values)] * rng.choice([0, 1, 1, 1, 1, 1, 2])
        gcp += [(key if rng.random() < 0.9 else 8000000 + i, *gcp_values)] * rng.choice(
            [0, 1, 1, 1, 1, 1, 3]
        )
    return local, gcp


def _build_export_lines(rng, tables_by_side):
    columns = [name.upper() for name in APPLICATION]
    headers = [
        columns,
        columns[::-1],
        [*columns, "LOAD_TAG", "ID"],
        [*columns[:-1], "occupation_type"],
        None,
        columns,
    ]
    lines = []
    for side_no, (side, table) in enumerate(tables_by_side.items()):
        separator = ";" if side == "local" else ","
        for file_no, header in enumerate(headers):
            file_lines = [
                _format_csv_line(rng, header, separator) if header else 'ID,"CODE'
            ]
            for row in table[file_no::4] if file_no < 4 else table[: 3 * (5 - file_no)]:
                values = [
                    _format_export_value(rng, dict(zip(columns, row)).get(name))
                    for name in header or columns
                ]
                line = _format_csv_line(rng, values, separator)
                file_lines.append(
                    line
                    if rng.random() < 0.93
                    else rng.choice(["", line[:9], line + separator, line + '"'])
                )
            lines += [
                (10 * side_no + file_no, line_no, side, text)
                for line_no, text in enumerate(file_lines, start=1)
            ]
    return [*lines, (98, 2, "gcp", "1,F,Y,N,1.0,x,-1,y")]


def _format_export_value(rng, value):
    if value is None or value != value:
        return rng.choice(["", "NA", "N/A", "NULL", "null", "NaN"])
    if isinstance(value, int):
        return rng.choices(
            [value, f"{value}.0", f"{value}.00", f"+{value}"], [80, 10, 1, 1]
        )[0]
    return value
