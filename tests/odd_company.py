"""Generate random edge-case extracts that violate every assumption about real data except key constraints.

All values, including the malformed JSON, are synthetic test data. They are drawn from short lists so
that ties, zero sums, boundary values and dangling references are common.
"""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from random import Random

from tallymill.sources.schemas import MONTH_COLUMNS
from tests.company import CompanyBuilder, utc_timestamp, day

MONTHS = (
    "2023-11",
    "2024-04",
    "2024-05",
    "2025-01",
    "2025-04",
    "2025-05",
    "2025-06",
    "2025-09",
    "2025-12",
    "2026-01",
    "2026-03",
    "2026-04",
    "2026-04",
    "2026-05",
    "2027-02",
)
ACCOUNT_NUMBERS = (
    "1000",
    "1099",
    "1100",
    "1-4000",
    "1500",
    "1600",
    "1700",
    "1800",
    "1950",
    "2200",
    "2300",
    "2400",
    "2500",
    "3000",
    "3150",
    "3249",
    "4000",
    "4000",
    "4010",
    "4010-01",
    "R4099",
    "40100",
    "4100",
    "4299",
    "4300",
    "5000",
    "5110",
    "5500",
    "6000",
    "6000 ",
    "6300",
    "6700",
    "6999",
    "7000",
    "7099",
    "7100",
    "8000",
    "9000",
    "TEMP",
    "400",
    "٤٠٠٠",
    "",
    None,
)
ACCOUNT_NAMES = (
    "Plain",
    "Plain",
    "Other",
    "Depr. & amort.",
    "AMORTIZED fees",
    "Stock-Based pay",
    "sbc",
    "Implementation",
    "Cash & Equivalents",
    "Current Debt",
    "Intangible Assets",
    "Deferred Revenue",
    "",
)
AMOUNTS = (
    None,
    "0",
    "100",
    "100",
    "100",
    "-100",
    "250.50",
    "-0.01",
    "5000",
    "5000.01",
    "-2500",
    "55000",
    "-60000",
)
NUMBER_TEXTS = (
    None,
    "",
    " ",
    "0",
    "100",
    " 4200 ",
    "50000",
    "-5000",
    "25000",
    "+7",
    ".5",
    "5.",
    "0.005",
    "-0.005",
    "1.5e4",
    "2E-1",
    "1e17",
    "1e400",
    "NaN",
    "Infinity",
    "12,500",
    "(350)",
    "50%",
    "1d",
    "0x10",
    "1_000",
    "\t5",
    "5\n",
    "١٢",
)
PROBABILITIES = (
    None,
    "0",
    "49.99",
    "50",
    "79.5",
    "80",
    "100",
    "150",
    "-10",
    "high",
    "8e1",
    "1e400",
    "inf",
)
TIME_TEXTS = (
    None,
    "",
    "soon",
    "2026",
    "2026-4-1",
    "2026-02-30",
    "2026-04-01T24:00:00Z",
    "2026-04-01T10:00",
    "2026-04-01T10:00:00 UTC",
    "2025-12-31T23:30:00-02:00",
    "2026-01-01T00:30:00+0200",
    "2026-03-31T23:59:59.999999Z",
    " 2026-04-15 ",
    "2026-04-01",
    "2026-05-04 22:00:00",
    "2026-05-05T00:00:00.000Z",
    "2026-05-05T02:00:00",
    "2026-09-10",
    "2027-01-01",
    "2025-06-30",
    "1969-12-31T23:00:00Z",
)
FLAGS = (None, "true", "TRUE", "True", "false", "false", " true", "yes", "")
TEXTS = (
    None,
    "",
    " ",
    "Acme",
    " acme ",
    "Ácme",
    "An ADD-ON",
    'say "hi", then\nleave',
    "a\r\nb\rc",
    "back\\slash\\",
    "#1",
    '""',
    "null",
    "確認 😀",
)
STAGES = (None, "", "a", "A", "b", "c", "won", "é", "gone")
PROCESSES = (None, "direct", "direct", "resale", "")
OWNERS = (None, "", "1", "2", "3", "10", "unknown")
RECORD_IDS = (
    None,
    "",
    "1",
    "01",
    "2",
    "3",
    "4",
    "5",
    "900",
    "x-1",
    " 6",
    "99999999999999999999",
)
BROKEN_BODIES = (
    None,
    "",
    "null",
    "[]",
    "<html>fault</html>",
    '{"status":"error"}',
    '{"results":null,"items":null}',
    '{"results":{},"items":7}',
    '{"results":[],"items":[]} tail',
    "{'results':[],'items':[]}",
    '[{"results":[],"items":[]}]',
    '{"results":[],"items":[]},"x":1',
    '{"results":[],"items":[],"paging":{"next":tru}}',
)
SUBSIDIARIES = (None, 1, 2, 3, 4, 77)
DEPARTMENTS = (None, None, 11, 12, 13, 14, 21, 77)


class EdgeCaseCompanyBuilder:
    def __init__(self, company: CompanyBuilder, seed: int):
        self.add, self.random = company.add, Random(seed)
        self.pick = self.random.choice
        self.customers = (None, *range(1, 14))
        self.transactions = [-70, -1, 0, 63, 64, 2**40, *range(100, 700)]

    def fill(self) -> None:
        self.dimensions()
        self.documents()
        self.budget_and_tasks()
        self.catalog()
        self.deals()
        self.pages()
        self.support()

    def moment(self, months=MONTHS):
        return utc_timestamp(f"{self.pick(months)}-01") + timedelta(
            hours=self.pick((0, 0, 23, 72, 96, 24 * 33 + 23, 24 * 36))
        )

    def amount(self):
        text = self.pick(AMOUNTS)
        return text and Decimal(text)

    def add_with_copies(self, table, **row):
        for _ in range(self.pick((1, 1, 1, 2))):
            self.add(table, **row)

    def dimensions(self):
        pick = self.pick
        flag_values = ("T", "F", "F", "t", None)
        for account_id, account_number in enumerate((*ACCOUNT_NUMBERS, None), 1):
            account = {
                "account_number": account_number,
                "account_name": pick(ACCOUNT_NAMES),
                "account_type": pick("AB"),
            }
            parent_id = pick(
                (
                    None,
                    999,
                    account_id,
                    *[account_id - 1] * 9,
                    self.random.randint(1, 44),
                )
            )
            self.add(
                "gl_accounts",
                account_id=account_id,
                **account,
                is_inactive=pick(flag_values),
                parent_id=parent_id,
            )
        for period_id, month in enumerate(MONTHS * 2, 1):
            flags = {
                name: pick("FFFFFFFFFFTf") if period_id > 15 else "F"
                for name in ("is_adjust", "is_quarter", "is_year")
            }
            start_date = day(month).replace(day=pick((1, 1, 28)))
            self.add(
                "accounting_periods",
                period_id=period_id,
                period_name=month,
                start_date=start_date,
                **flags,
            )
        unit_names = {11: "Presales", 12: "Inside SALES", 13: "Marketing", 21: "Sales"}
        unit_ids_by_kind = {
            "subsidiary": range(1, 7),
            "department": range(11, 15),
            "class": [21],
            "Location": [31],
            "account": [999],
        }
        for kind, ids in unit_ids_by_kind.items():
            for unit_id in ids:
                unit = {
                    "unit_id": unit_id,
                    "kind": kind,
                    "unit_name": unit_names.get(unit_id, "Unit"),
                    "country": pick(TEXTS),
                }
                self.add(
                    "org_units",
                    **unit,
                    parent_id=pick((None, 11, unit_id - 1, *ids)),
                    is_inactive=pick(flag_values),
                )
        for customer_id in range(1, 12):
            profile = {
                "industry": pick(TEXTS),
                "subsidiary_id": pick((*SUBSIDIARIES, 5)),
                "is_inactive": pick(flag_values),
            }
            self.add(
                "erp_customers",
                customer_id=customer_id,
                customer_name=pick(TEXTS),
                **profile,
            )

    def documents(self):
        pick = self.pick
        account_ids = (None, 999, *range(1, 45), *range(17, 23))
        tran_types = (
            *["CustInvc"] * 7,
            "custinvc",
            "CustPymt",
            "CustCred",
            "VendBill",
            "Journal",
            "ExpRept",
            "SalesOrd",
        )
        for transaction_id in self.transactions:
            tran_time = self.moment()
            if self.random.random() < 0.93:
                header = {
                    "tran_type": pick(tran_types),
                    "tran_date": tran_time.date(),
                    "customer_id": pick(self.customers),
                }
                timestamps = {
                    "created_at": self.moment([f"{tran_time:%Y-%m}"]),
                    "modified_at": utc_timestamp("2026-04-01"),
                }
                self.add(
                    "erp_transactions",
                    transaction_id=transaction_id,
                    **header,
                    **timestamps,
                    subsidiary_id=pick(SUBSIDIARIES),
                    memo=pick(TEXTS),
                )
            for line_no in range(pick((0, 1, 1, 2, 3))):
                line = {
                    "is_mainline": pick("FFFFFTf"),
                    "account_id": pick((17, 19, pick(account_ids))),
                    "amount": self.amount(),
                }
                self.add(
                    "transaction_lines",
                    transaction_id=transaction_id,
                    line_no=line_no,
                    **line,
                    department_id=pick(DEPARTMENTS),
                )
            tran_period_id = next(
                (
                    n
                    for n, month in enumerate(MONTHS, 1)
                    if month == f"{tran_time:%Y-%m}"
                ),
                None,
            )
            for line_no in range(pick((0, 1, 2, 4))):
                line = {
                    "account_id": pick(account_ids),
                    "period_id": pick((tran_period_id, self.random.randint(1, 32))),
                    "amount": self.amount(),
                }
                org_units = {
                    "subsidiary_id": pick(SUBSIDIARIES),
                    "department_id": pick(DEPARTMENTS),
                }
                self.add(
                    "ledger_lines",
                    transaction_id=transaction_id,
                    line_no=line_no,
                    **line,
                    **org_units,
                )

    def support(self):
        pick = self.pick
        for item_id in range(150):
            for submitted_at in sorted({self.moment() for _ in range(pick((1, 1, 3)))}):
                balance_date = pick(
                    (
                        None,
                        "2026-03-31",
                        "2026-04-01",
                        *["2026-04-30"] * 4,
                        "2026-05-01",
                    )
                )
                item = {
                    "subsidiary_id": pick(SUBSIDIARIES),
                    "account_id": pick((None, 999, *range(1, 20))),
                }
                item |= {
                    "balance_date": balance_date and day(balance_date),
                    "amount": self.amount(),
                }
                self.add_with_copies(
                    "balance_support",
                    item_id=item_id,
                    submitted_at=submitted_at,
                    **item,
                )

    def budget_and_tasks(self):
        pick = self.pick
        for _ in range(90):
            row = {
                "account_number": pick((*ACCOUNT_NUMBERS, "6555")),
                "account_name": pick(TEXTS),
                "department_id": pick(DEPARTMENTS),
            }
            monthly_amounts = {name: pick(NUMBER_TEXTS) for name in MONTH_COLUMNS}
            self.add_with_copies(
                "budget_lines",
                **row,
                fiscal_year=pick((None, 26, 3000, 2025, 2026, 2026, 2026, 2027)),
                **monthly_amounts,
            )
        due_rules = (
            None,
            "EOM",
            " e o m",
            "EOM - 2",
            "EOM-99",
            "EOM-0",
            "EOM+1",
            "BD +1",
            "bd+2",
            "BD +3",
            "BD+04",
            "BD +5",
            "BD+100",
            "BD",
            "x",
        )
        statuses = (
            None,
            "Complete",
            " COMPLETE ",
            "Blocked",
            "In Progress",
            "Not Started",
            "complete\t",
            "",
        )
        for update_id in range(160):
            task = {
                "task_id": self.random.randint(1, 90) * 100_000,
                "subsidiary_id": pick(SUBSIDIARIES),
                "task_name": pick(TEXTS),
            }
            month = day(
                pick(
                    (
                        "2026-04",
                        "2026-04-17",
                        "2026-04",
                        "2026-01-31",
                        "2026-05",
                        "2024-02",
                        "1969-11",
                    )
                )
            )
            state = {
                "phase": pick((None, "Close", "close")),
                "due_rule": pick(due_rules),
                "status": pick(statuses),
            }
            self.add_with_copies(
                "close_task_log",
                update_id=update_id,
                **task,
                **state,
                close_month=month,
                updated_at=self.moment(["2026-05"]),
            )

    def catalog(self):
        pick = self.pick
        for entry_id in range(0, 36, 3):
            stages = [pick((None, *[self.stage()] * 6)) for _ in range(pick((0, 3, 6)))]
            pipeline_def = {
                "pipeline_id": pick(PROCESSES),
                "pipeline_label": pick(TEXTS),
                "stages": pick((None, stages, stages, stages)),
            }
            owner_def = {
                "owner_id": pick(OWNERS[:-1]),
                "first_name": pick(TEXTS),
                "last_name": pick(TEXTS),
            }
            choices = pick(
                (
                    None,
                    [],
                    [
                        {"choice_label": pick(TEXTS)},
                        None,
                        {"choice_label": pick(TEXTS)},
                    ],
                )
            )
            property_def = {
                "object_type": pick((None, "deals", "contacts", "companies", "Deals")),
                "hidden": pick((None, True)),
            }
            property_def |= {
                "property_name": pick((None, "name", "amount", "unused", "")),
                "description": pick(TEXTS),
                "choices": choices,
            }
            self.add("crm_catalog", entry_id=entry_id, pipeline_def=pipeline_def)
            self.add(
                "crm_catalog",
                entry_id=entry_id + 1,
                owner_def=pick((None, owner_def, owner_def, owner_def)),
            )
            self.add("crm_catalog", entry_id=entry_id + 2, property_def=property_def)

    def stage(self):
        pick = self.pick
        metadata = pick(
            (None, {"probability": pick(PROBABILITIES)}, {"probability": "25"})
        )
        return {
            "stage_id": pick(STAGES[:-1]),
            "stage_label": pick(TEXTS),
            "display_order": pick((None, 0, 1, 2)),
            "metadata": metadata,
        }

    def deal_properties(self):
        pick = self.pick
        return {
            "deal_name": pick(TEXTS),
            "amount": pick(NUMBER_TEXTS),
            "probability": pick(PROBABILITIES),
            "stage_id": pick(STAGES),
            "pipeline_id": pick(PROCESSES),
            "owner_id": pick(OWNERS),
            "is_won": pick(FLAGS),
            "is_closed": pick(FLAGS),
            "lead_source": pick(TEXTS),
            **{
                name: pick(TIME_TEXTS)
                for name in ("closed_at", "created_at", "modified_at")
            },
        }

    def deals(self):
        pick = self.pick
        for deal_id in (-5, 2**50, *range(1, 150)):
            for pulled_at in sorted({self.moment() for _ in range(pick((1, 1, 2, 4)))}):
                entries = [
                    {"stage_id": pick(STAGES), "entered_at": self.moment(MONTHS[-5:])}
                    for _ in range(pick((0, 2, 9)))
                ]
                history = pick(
                    (
                        None,
                        entries,
                        entries,
                        [None, {"stage_id": "a", "entered_at": None}, *entries],
                    )
                )
                extra_fields = {
                    "next_step": pick(TEXTS),
                    "customer_id": pick(self.customers),
                    "stage_history": history,
                }
                self.add_with_copies(
                    "crm_deals",
                    deal_id=deal_id,
                    pulled_at=pulled_at,
                    **self.deal_properties(),
                    **extra_fields,
                )

    def entry(self, object_type):
        pick = self.pick
        if object_type == "transaction":
            item = {
                "transaction_id": pick((*RECORD_IDS, *map(str, range(100, 112)))),
                "tran_type": pick((None, "", "Journal", "Journal")),
            }
            item |= {
                "tran_date": pick((*["2026-04-01"] * 30, *TIME_TEXTS)),
                "modified_at": pick(TIME_TEXTS),
                "customer_id": pick(RECORD_IDS),
            }
            return {name: value for name, value in item.items() if value is not None}
        properties = {
            name: pick(TEXTS)
            for name in ("name", "email", "firstname", "a.b", "Name")
            if pick((0, 1, 1))
        }
        properties |= {
            "employees": pick(("7", "50-100", "3000000000")),
            "annual_revenue": pick(NUMBER_TEXTS),
        }
        properties |= {"customer_id": pick(RECORD_IDS), **self.deal_properties()}
        return {
            "id": pick(RECORD_IDS),
            "properties": pick((None, {}, [], "text", *[properties] * 12)),
        }

    def pages(self):
        pick = self.pick
        object_types = ("transaction", "deals", "contacts", "companies", "tickets")
        for response_id in range(260):
            pull_id = self.random.randrange(60)
            object_type = object_types[pull_id % 5]
            entries = [
                pick((None, 7, "text", *[self.entry(object_type)] * 20))
                for _ in range(pick((0, 1, 4)))
            ]
            paging = pick(
                (
                    None,
                    {},
                    {"next": {"after": ""}},
                    {"next": {"after": "9"}},
                    {"next": {"after": "9"}},
                )
            )
            page = (
                {"items": entries, "hasMore": pick((None, False, True))}
                if pull_id % 5 == 0
                else {
                    "results": entries,
                    "paging": paging,
                }
            )
            payload = json.dumps(
                page, indent=pick((None, 1)), ensure_ascii=pick((True, False))
            )
            body = pick(
                (
                    pick(BROKEN_BODIES),
                    payload[: self.random.randrange(len(payload))],
                    payload[:-1],
                    *[payload] * 9,
                )
            )
            page_metadata = {
                "response_id": response_id,
                "pull_id": pull_id,
                "object_type": object_type,
                "page_no": pick((-1, 0, 0, 0, 1, 1, 2, 4, 2**31 - 1)),
            }
            status = pick((None, 429, *[200] * 14))
            self.add_with_copies(
                "api_pages",
                **page_metadata,
                fetched_at=self.moment(MONTHS[-4:]),
                http_status=status,
                body=body,
            )
