"""Synthetic edge-case rows, sampled from small value pools so that ties and key collisions are frequent."""

import random
from decimal import Decimal

from holdfast.schemas import ACCOUNTS, CONTRACTS, DATE, EVENTS, BOOLEAN, TICKETS
from holdfast.sources.archive import RECORD_TABLES
from tests.support import (
    account,
    days_ago,
    make_contract,
    make_event,
    hours_later,
    make_ticket,
    write_snapshot,
)

DOMAINS = [f"odd{index}.example" for index in range(25)] + ["açaí.example", "x"]
UNKNOWN_DOMAINS = [
    "odd.example",
    "od1.example",
    "odd111.example",
    "acaí.example",
    "dod1.example",
    "xy",
    "y",
    "none",
    "",
]
OWNERS = [
    None,
    "",
    " - ",
    "Kim Ode",
    "kim ode",
    "Kim_Ode",
    "Resumo Geral",
    "../..",
    "<b>&'\"",
    "李",
    "a\nb",
    "100%",
]
NAMES = [
    "N/a",
    "ab",
    "abc",
    "ABC",
    "aaaa",
    "aaa",
    "Oddity Works Ltda",
    "oddity works ltd",
    "Oddity Works Ltda.",
    "😀😀😀x",
    "Oddity 😀 Works Ltda",
    "Oddity 😀 Works Ltd",
]
LABELS = [
    None,
    "",
    "(Blank)",
    " mid-SIZE b2b",
    "a- b",
    "x--y",
    "d'ávila\t",
    "3d/VR",
    "\xa0web",
]
AGES_IN_DAYS = [
    None,
    -400,
    -1,
    0,
    1,
    2,
    3,
    6,
    7,
    14,
    15,
    29,
    30,
    31,
    32,
    60,
    61,
    90,
    91,
    19813,
]
AMOUNTS = [None, *map(Decimal, ["0", "-0.50", "-1299.50", "100", "100", "99999999.99"])]
TIMES = [
    None,
    "00:00:00",
    "00:30:00",
    "01:00:01",
    "23:30:00",
    "23:59:59",
    "24:00:00",
    "12:00:00.5",
    "noon",
]

VALID_CELLS = {
    "text": [
        None,
        "",
        "NA",
        " NA",
        "none",
        ' say "hi", \\',
        "two\r\nlines",
        "\n",
        "#note",
        "\t",
        "é😀",
        "Active",
    ],
    "number": [
        None,
        "nan",
        "7.0",
        "1e2",
        " 4 ",
        "+3",
        "2.5",
        "-2.5",
        "199.995",
        ".5",
        "5.",
        "1.234,56",
        "\t4",
        "1e-30",
    ],
    "date": [
        None,
        "2024-02-29",
        "2024-03-30",
        "2024-04-15",
        "2023-02-29",
        "2024-3-1",
        "31/03/2024",
        " 2024-01-01",
    ],
    "flag": [None, "True", "false", "TRUE", "yes", " True"],
    "time": [None, "N/A", "00:00:00", "23:59:59.125"],
}
INVALID_CELLS = {
    "number": ["1e30", "99999999.995", "2147483647.5"],
    "time": ["24:00:00", "1:00:00", "12:00:00\n"],
}


def write_edge_case_snapshot(folder, base=None, seed=0):
    rng = random.Random(seed)
    return write_snapshot(
        folder, base, **_generate_table_rows(rng), **_generate_deliveries(rng)
    )


def _random_email(rng, domains):
    template = rng.choice(
        ["a@{}"] * 6 + [" A@{} ", "a@{}@b", "a.{}", "a@sub.{}", "a@{}\t"]
    )
    return rng.choice([str, str.upper])(template.format(rng.choice(domains)))


def _generate_table_rows(rng):
    choice = rng.choice

    def random_date():
        age = choice(AGES_IN_DAYS)
        return None if age is None else days_ago(age)

    account_ids = [f"odd-{index}" for index in range(60)]
    accounts = [
        account(
            key,
            company_name=choice(NAMES),
            billing_email=_random_email(rng, DOMAINS + ["none", ""]),
            status=choice(
                [
                    "Active",
                    " ACTIVE ",
                    "at risk",
                    "at risk",
                    "At-Risk",
                    "Active\t",
                    "Churned",
                    None,
                ]
            ),
            cs_owner=choice(OWNERS),
            mrr=choice(AMOUNTS),
            health_score=choice([None, -1, 0, 29, 30, 49, 50, 69, 70, 101]),
            nps_score=choice([None, -1, 0, 3, 4, 6, 7, 10, 11]),
            **{
                name: choice(LABELS)
                for name in ("segment", "industry", "country", "plan")
            },
        )
        for key in account_ids
    ]
    contracts = [
        make_contract(
            f"odd-{index}",
            choice(account_ids[:40]),
            start_date=random_date(),
            end_date=choice(
                [
                    random_date(),
                    random_date(),
                    days_ago(-30),
                    days_ago(-31),
                    days_ago(-365),
                    days_ago(-366),
                ]
            ),
            arr=choice(AMOUNTS),
            renewal_status=choice([None, "null", "RENEWED", "not renewed", "Pending"]),
            payment_status=choice([None, " overdue", "Current", "Current"]),
        )
        for index in range(250)
    ]
    events = [
        make_event(
            f"odd-{index}",
            None,
            org_id=choice(["odd-a", "odd-A", "900001"]),
            admin_email=_random_email(
                rng, choice([DOMAINS[:3], DOMAINS[:20] + UNKNOWN_DOMAINS])
            ),
            user_id=choice([None, "", "u", " u", "U"]),
            event_type=choice([None, "error", "Error "]),
            event_date=random_date(),
            event_time=choice(TIMES),
            platform=choice(LABELS),
            feature_module=choice(LABELS),
            duration_sec=choice([None, -1, 0, 5, 2**31 - 1]),
            ingested_at=hours_later(choice([-3000, -1500, -200, 0, 0])),
        )
        for index in range(3000)
    ]
    # Build a chain starting at an account's domain, in which adjacent domains share an org_id.
    domain_chain = [DOMAINS[0], *(f"link{index}.example" for index in range(4))]
    events += [
        make_event(
            f"link-{index}-{offset}",
            None,
            org_id=f"link-{index}",
            admin_email=f"a@{domain_chain[index + offset]}",
        )
        for index in range(4)
        for offset in (0, 1)
    ]
    tickets = [
        make_ticket(
            f"odd-{index}",
            None,
            org_id=choice([900001, -1, 2**62]),
            requester_email=_random_email(rng, DOMAINS + UNKNOWN_DOMAINS),
            subject=choice(NAMES + [None]),
            category=choice(LABELS),
            priority=choice([None, "critical", "HIGH", "Low", "--", "rare"]),
            status=choice([None, "open", "in progress", "In-Progress", "Resolved"]),
            created_date=random_date(),
            resolved_date=random_date(),
            resolution_days=choice([None, -1, 0, 1, 2, 9, 2**31 - 1]),
            satisfaction=choice([None, 0, 1, 2, 5, 6]),
            reopened=choice([None, True, False]),
            ingested_at=hours_later(choice([-3000, -1500, 0])),
        )
        for index in range(400)
    ]
    lines = [
        "=",
        "Kim Ode=old@x.example",
        " Kim Ode\xa0= new=1@x.example\t",
        "kim ode=",
        "../..=up@x.example",
    ]
    lines += [
        "<b>&'\"=markup@x.example",
        "Resumo Geral=up@x.example",
        "100%=all@x.example",
        "no sign",
    ]
    return {
        ACCOUNTS.name: accounts,
        CONTRACTS.name: contracts,
        EVENTS.name: events,
        TICKETS.name: tickets,
        "recipient_lines": [
            {"line_no": 9000 + index, "line_text": line}
            for index, line in enumerate(lines)
        ],
        "account_outcomes": [
            {
                "account_id": key,
                "churned": choice([None, True, False]),
                "outcome_date": random_date(),
            }
            for key in [*account_ids[10:], "nobody"]
        ],
    }


def _column_kind(spec, name):
    if name in spec.number_columns:
        return "number"
    return (
        "time"
        if name in spec.time_columns
        else {DATE: "date", BOOLEAN: "flag"}.get(spec.columns[name], "text")
    )


def _record(rng, spec, key, inject_errors):
    choice = rng.choice
    cells = {
        name: choice(VALID_CELLS[_column_kind(spec, name)]) for name in spec.columns
    }
    required_values = {
        "company_name": "none",
        "org_id": "7.0",
        "account_id": f"odd-{rng.randrange(61)}",
    }
    cells |= {
        name: required_values.get(name) or _random_email(rng, DOMAINS + UNKNOWN_DOMAINS)
        for name in spec.required
    }
    cells[spec.key] = f"odd-{key}"
    if inject_errors:
        for name in rng.sample(list(spec.columns), 3):
            cells[name] = choice(
                [None, "abc", "odd-1", *INVALID_CELLS.get(_column_kind(spec, name), [])]
            )
    return cells


def _generate_deliveries(rng):
    tables = {name: [{"file_id": 777}] for name in RECORD_TABLES.values()}
    manifest = [
        {
            "file_id": 777,
            "table_name": "CRM_ACCOUNTS",
            "delivered_at": hours_later(1),
            "header_line": "account_id",
        }
    ]
    scenarios = {
        ACCOUNTS: ["whole", "partial", "faulty", "foreign"],
        CONTRACTS: ["whole", "partial", "faulty"],
        EVENTS: ["partial", "partial", "faulty", "empty"],
        TICKETS: ["whole", "faulty", "lone"],
    }
    for spec, record_table in RECORD_TABLES.items():
        for scenario in scenarios[spec]:
            required_columns = [spec.key, *spec.required]
            header = {
                "partial": [*rng.sample(list(spec.columns), 5), *required_columns],
                "foreign": [
                    *required_columns,
                    " plan",
                    "Plan",
                    "",
                    "ingested_at",
                    "file_id",
                    "a.b`",
                ],
                "lone": ["subject"],
            }.get(scenario, list(spec.columns))
            file_id, delivered_at = 500 - len(manifest), hours_later(
                rng.choice([1, 1.0000001, 9])
            )
            manifest.append(
                {
                    "file_id": file_id,
                    "table_name": spec.name,
                    "delivered_at": delivered_at,
                    "header_line": ",".join(header),
                }
            )
            keys = (
                []
                if scenario == "empty"
                else rng.sample([*range(70), 5000, 5001, "1 "], 40)
            )
            tables[record_table] += [
                {"file_id": file_id, **_record(rng, spec, key, scenario == "faulty")}
                for key in keys
            ]
    return {**tables, "export_files": manifest}
