"""Small random synthetic tables with ties, duplicates, orphans, unusual text and deliberately corrupted values.

Values are drawn from short lists, so keys collide often and one skewed key holds about a third of the rows.
"""

import random
from datetime import date, datetime, timedelta

from orderloom import schema
from tests.support.rows import write_table

ALL_TABLES = (
    schema.FEED,
    schema.BRANCH_FEED,
    schema.FEED_FILE,
    schema.INVOICE_LINE_ENTRY,
    *schema.LEDGER_TABLES,
    *schema.LOG_TABLES,
)

_NAMES = [
    "ACME CO.LTD",
    "Acme Co Ltd",
    "ÉTOILE 24H",
    "O'HARA-SMITH\r\nTRADING",
    "倉庫 𠮷 SUPPLY",
    "...",
    "---",
    "B" * 60,
]
_LINE_DESCRIPTIONS = [
    "Pens",
    "Pens",
    "Pens",
    "pens",
    "Ink ",
    'Tape 2" wide',
    "Glue\\",
    "Paper, A4",
    "Écran",
]
_INVOICE_REFERENCES = ["INV1", "INV1", "INV2", "inv1", "INV10", " "]
_STATUSES = ["Paid", "Paid", "Pending", "Pending", "pending", "Rejected"]
_HOLD_REASONS = [None, None, "", "Damaged", "Late", "Qualité"]
_PHONES = [
    "5550100",
    "0005550100",
    "55550199",
    "555501990",
    "0000",
    "123",
    "555o100",
    "",
]

# Feed column -> (valid values, invalid values).
_FEED_TEXT = {
    "order_date": (
        [
            "05-MAR-2022",
            "2022/3/5",
            "03.05.22",
            "25-03-2022",
            " 5 march 2022 ",
            "20220305",
            "03052022",
            "31DEC2021",
        ],
        [
            None,
            "",
            "30-02-2022",
            "2022-03-05 10:00",
            "05-MAR-2022.",
            "0000-01-01",
            "5-MARCH-22",
        ],
    ),
    "supplier_name": (
        [*_NAMES, " ACME CO.LTD ", "ACME CO.LTD", "NEW LTD", "new ltd"],
        [None, "  ", "É" * 101, "TWIN"],
    ),
    "supp_contact_name": (["Kim", "Kim", " Kim", "é" * 25], [None, "", "é" * 26]),
    "supp_address": (
        ["1, Mill Lane, -, Upton", "1, Mill Lane, Upton", "-, - , Upton"],
        [None, " -,", "x" * 501],
    ),
    "supp_contact_number": (
        ["555 0100", "555 0100", "5550100.", ",555o100\\1, 2"],
        [None, " , ", "1," + "2" * 201],
    ),
    "supp_email": (
        ["kim@acme.example", "kim@acme.example", "KIM@acme.example "],
        [None, "@" * 101],
    ),
    "order_total_amount": (
        ["1,000", "1000", "I000", "-12.50", None, "", "٣", "99999999", "100000000"],
        ["1" * 17],
    ),
    "order_description": (_LINE_DESCRIPTIONS, [None, "", "é" * 126]),
    "order_status": (["Open", "Received", "Cancelled"], [None, "", "s" * 11, "s" * 51]),
    "order_line_amount": (
        ["100", "100", "1,00", "1oo", "0" * 40 + "250", None],
        ["9" * 17, "9" * 40],
    ),
    "invoice_reference": ([*_INVOICE_REFERENCES, None, ""], ["I" * 21]),
    "invoice_date": (
        ["01-APR-22", "04/01/2022", "13042022", "2022-04-01"],
        [None, "soon", "31-04-2022"],
    ),
    "invoice_status": (_STATUSES, [None, "", "Outstanding"]),
    "invoice_hold_reason": (_HOLD_REASONS, ["h" * 101]),
    "invoice_amount": (["40", "S0", "6 0.5", None, "9" * 16], ["9" * 17]),
    "invoice_description": ([None, "", "Deposit"], ["d" * 201]),
}


def _random_timestamp(rng):
    days = rng.choice([0, 0, 7, 8, 70, 90, 91, 97, 181, 200, -1])
    return datetime(2023, 1, 1) + timedelta(
        days=days, hours=rng.choice([0, 0, 2.5]), microseconds=rng.choice([0, 0, 1, -1])
    )


def _random_date(rng):
    start = rng.choice(
        [date(2021, 12, 25), date(2022, 6, 20), date(2022, 8, 25), date(2022, 8, 25)]
    )
    return start + timedelta(rng.choice([0, 0, 0, 6, 7, 14, 15, 30, 31, 36, 37]))


def stored_rows(rng):
    choice = rng.choice
    suppliers = [
        {
            "name": name,
            "address": choice(["1, Mill Lane, Upton", ' "The Yard" ', ""]),
            "contact_number_1": choice(
                [*_PHONES, str(rng.randrange(10**7)), str(rng.randrange(10**7))]
            ),
            "contact_number_2": choice([None] * 8 + _PHONES),
            "contact_person": "Kim",
            "email_address": choice(
                [
                    "kim@acme.example",
                    " KIM@acme.example",
                    " ",
                    f"{index}@x.example",
                    f"{index}@x.example",
                ]
            ),
        }
        for index, name in enumerate([*_NAMES, "TWIN", "TWIN", ""])
    ]
    orders = [
        {
            "order_ref": order_ref,
            "order_date": _random_date(rng),
            "order_total_amount": choice(
                [
                    "0",
                    "-0.50",
                    "350",
                    "350",
                    "9000",
                    "9000",
                    "24999.99",
                    "25000",
                    "25000",
                    "100000000",
                ]
            ),
            "order_description": choice(["Stationery", "Stationery", "Tools"]),
            "status": choice(["Open", "Closed", "open", "Awaiting budget\nholder"]),
            "supplier_id": choice([1, rng.randint(1, 13), rng.randint(1, 13)]),
        }
        for order_ref in [
            *(f"PO{number}" for number in range(1, 50)),
            "PO007",
            "PO90",
            "PO90",
            "po91",
            "PO9X",
            "P",
            "PO-5",
        ]
    ]
    lines = [
        {
            "order_id": choice([1, rng.randint(1, 5), rng.randint(1, 60)]),
            "order_line_description": choice(_LINE_DESCRIPTIONS),
            "order_line_number": choice([1, 1, 2]),
            "order_line_status": choice(
                ["Received", "Received", "Received", "Cancelled", "cancelled"]
            ),
            "order_line_amount": choice(
                ["100", "100", "100", "1", "250", "99.99", "110", "-5", "90000"]
            ),
        }
        for _ in range(200)
    ]
    invoices = [
        {
            "invoice_reference": choice(_INVOICE_REFERENCES),
            "invoice_date": _random_date(rng),
            "invoice_status": choice(_STATUSES),
            "invoice_hold_reason": choice(_HOLD_REASONS),
        }
        for _ in range(150)
    ]
    invoice_lines = [
        {
            "invoice_id": choice(
                [1, rng.randint(1, 160), rng.randint(1, 160), rng.randint(1, 160)]
            ),
            "invoice_amount": choice(
                ["40", "40", "40", "100", "0.01", "0", "-120.50", "250000", "1000000"]
            ),
            "invoice_description": choice([None, "", "Deposit", "a\r\nb"]),
            "order_line_id": choice([1, rng.randint(1, 210), rng.randint(1, 210)]),
        }
        for _ in range(300)
    ]
    return dict(
        zip(schema.LEDGER_TABLES, (suppliers, orders, lines, invoices, invoice_lines))
    )


def generate_feed_rows(rng, bad_share, count=400):
    """Generate feed rows in which about ``bad_share`` of the values are invalid. With 0, the whole feed loads."""
    order_refs = [
        "PO1",
        "PO1",
        "PO1",
        "PO2",
        "PO3",
        "PO100",
        "PO105",
        "po105",
        "PO0107",
        " PO1",
    ]
    invalid_refs = [
        "PO90-1",
        "PO404-1",
        "-",
        "PO1-",
        "PO1-x",
        "PO1-1234567890",
        "PO12345678901",
        "PO12345678901-1",
    ]

    def make_row(order_ref):
        raw_values = {
            name: rng.choice(invalid if rng.random() < bad_share else valid)
            for name, (valid, invalid) in _FEED_TEXT.items()
        }
        return {
            **raw_values,
            "order_ref": order_ref,
            "sent_at": None if rng.random() < 0.05 else _random_timestamp(rng),
        }

    order_refs += [f"PO{number}" for number in range(200, 230, 3)]
    rows = [make_row(order_ref) for order_ref in [*order_refs, None, ""]]
    while len(rows) < count:
        order_ref = rng.choice(rng.choice([order_refs, order_refs[:5]])) + rng.choice(
            ["", "-1", "-1", "-01", "-A- 2", "--2"]
        )
        rows.append(
            make_row(
                rng.choice(invalid_refs) if rng.random() < bad_share else order_ref
            )
        )
        if rng.random() < 0.1:
            rows.append(rng.choice(rows))
    return [
        {**row, "src_seq": src_seq}
        for row, src_seq in zip(rows, rng.sample(range(-500, 5000), len(rows)))
    ]


def _generate_file_records(rng):
    # Synthetic CSV fields, some with deliberately malformed quoting.
    fields = [
        "",
        "",
        "a",
        " b ",
        '""',
        '"c,d"',
        '"e""f"',
        'g"h',
        ' "i"',
        '"j\nk"',
        "l\\",
        '""""',
        "é" * 1000,
    ]
    invalid_fields = [
        '"open',
        '"x"y',
        '"x" ',
        '"""',
        "é" * 1001,
        '"' + '""' * 2001 + '"',
    ]
    for _ in range(80):
        record = [
            rng.choice(invalid_fields if rng.random() < 0.02 else fields)
            for _ in range(rng.choice([17] * 8 + [16, 18]))
        ]
        yield {
            "file_name": rng.choice(["a.csv", "a.csv", "b.csv"]),
            "record_text": rng.choice([",".join(record)] * 9 + [None, "", " "]),
        }


def _entries(rng):
    for entry_seq in rng.sample(range(-50, 500), 80):
        yield {
            "entry_seq": entry_seq,
            "invoice_line_id": rng.choice(
                [None, None, None, 1, 400, 400, 401, -7, rng.randint(290, 320)]
            ),
            "invoice_id": rng.choice([1, 1, 2, 3, 4, 5, None, 999]),
            "invoice_amount": rng.choice(["1.50", "-3", "0", "7", "7", None]),
            "invoice_description": rng.choice(
                [None, "", "Carriage", "é" * 100, "é" * 101]
            ),
            "order_line_id": rng.choice([1, 1, 2, 3, 4, 5, None, 999]),
        }


def _generate_log_rows(rng, table, messages):
    for log_id in rng.sample(range(1000), 60):
        logged_at = datetime(2022, 3, 13) + timedelta(
            hours=rng.randrange(40), microseconds=rng.choice([0, 0, 1, 999_999])
        )
        yield dict(
            zip(
                table.columns,
                (
                    log_id,
                    logged_at,
                    rng.choice(messages),
                    rng.choice([None, "line one\nline two"]),
                ),
            )
        )


def write_edge_case_tables(folder, seed, main_feed_loads=True):
    """Write every table. Either the main feed or the branch feed loads with no rejected rows."""
    rng = random.Random(seed)
    migration_messages = [
        "Migration Succeeded",
        "Migration Succeeded",
        "Migration Failed",
        "Migration Failed, Error",
        "migration failed",
        None,
    ]
    rows_by_table = {
        **stored_rows(rng),
        schema.FEED: generate_feed_rows(rng, 0 if main_feed_loads else 0.04),
        schema.BRANCH_FEED: generate_feed_rows(rng, 0.04 if main_feed_loads else 0),
        schema.FEED_FILE: _generate_file_records(rng),
        schema.INVOICE_LINE_ENTRY: _entries(rng),
        schema.MIGRATION_LOG: _generate_log_rows(
            rng, schema.MIGRATION_LOG, migration_messages
        ),
        schema.ERROR_LOG: _generate_log_rows(
            rng, schema.ERROR_LOG, ["Display Error ", "Migration Failed", None]
        ),
    }
    for table, rows in rows_by_table.items():
        write_table(folder, table, rows)


def write_empty_tables(folder):
    for table in ALL_TABLES:
        write_table(folder, table, [])
