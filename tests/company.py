"""Test data builder for a small company's extracts."""

from __future__ import annotations

import json
from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallymill.sources.schemas import SCHEMAS


def day(text: str) -> date:
    """Parse ``YYYY-MM-DD`` as a date, or ``YYYY-MM`` as the first day of that month."""
    return date.fromisoformat(f"{text}-01" if len(text) == 7 else text)


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


class CompanyBuilder:
    """Buffers rows and writes them as Parquet extracts. Each save appends one file per table that has new rows."""

    def __init__(self, folder: Path):
        self.folder = folder
        self.unsaved = {name: [] for name in SCHEMAS}
        self._ids = count(1)
        self._known = {}

    def add(self, table: str, **row) -> None:
        self.unsaved[table].append(row)

    def save(self) -> str:
        """Write the buffered rows and return the data directory. Requires an active Spark session."""
        for name, rows in self.unsaved.items():
            table_dir = self.folder / f"{name}.parquet"
            if rows or not table_dir.exists():
                table_dir.mkdir(parents=True, exist_ok=True)
                schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
                pq.write_table(
                    pa.Table.from_pylist(rows, schema), table_dir / "_arriving"
                )
                (table_dir / "_arriving").rename(
                    table_dir / f"part-{next(self._ids):06d}.parquet"
                )
                rows.clear()
        return str(self.folder)

    def _once(self, table: str, key: str, natural_key: object, **row) -> int:
        if (table, natural_key) not in self._known:
            self._known[table, natural_key] = next(self._ids)
            self.add(table, **{key: self._known[table, natural_key]}, **row)
        return self._known[table, natural_key]

    def account(self, number: str | None, name: str | None = None, **fields) -> int:
        defaults = {
            "account_number": number,
            "account_name": name or f"Account {number}",
            "account_type": "General",
        }
        return self._once("gl_accounts", "account_id", number, **defaults | fields)

    def period(self, month: str, **flags) -> int:
        row = {
            "period_name": month,
            "start_date": day(month),
            "is_adjust": "F",
            "is_quarter": "F",
            "is_year": "F",
        }
        return self._once(
            "accounting_periods", "period_id", (month, *flags), **row | flags
        )

    def customer(self, name: str, **fields) -> int:
        return self._once(
            "erp_customers",
            "customer_id",
            name,
            **{"customer_name": name, "is_inactive": "F"} | fields,
        )

    def unit(self, name: str, kind: str = "department", **fields) -> int:
        return self._once(
            "org_units", "unit_id", name, kind=kind, unit_name=name, **fields
        )

    def header(self, tran_type: str, dated: str, **fields) -> int:
        entered_at = utc_timestamp(str(day(dated)))
        row = {
            "transaction_id": next(self._ids),
            "created_at": entered_at,
            "modified_at": entered_at,
        } | fields
        self.add("erp_transactions", tran_type=tran_type, tran_date=day(dated), **row)
        return row["transaction_id"]

    def line(
        self, transaction_id: int, month: str, number: str | None, amount, **fields
    ) -> None:
        row = {
            "account_id": self.account(number),
            "period_id": self.period(month),
            "subsidiary_id": 1,
        } | fields
        amount = None if amount is None else Decimal(amount)
        self.add(
            "ledger_lines",
            transaction_id=transaction_id,
            line_no=next(self._ids),
            amount=amount,
            **row,
        )

    def post(
        self,
        month: str,
        debit_account: str | None,
        credit_account: str,
        amount,
        transaction_id: int | None = None,
        **fields,
    ) -> int:
        """Add a balanced journal entry between two account numbers."""
        transaction_id = transaction_id or self.header("Journal", month)
        self.line(transaction_id, month, debit_account, amount, **fields)
        self.line(transaction_id, month, credit_account, -Decimal(amount), **fields)
        return transaction_id

    def document(
        self,
        tran_type: str,
        dated: str,
        amount,
        number: str,
        department_id: int | None = None,
        **fields,
    ) -> int:
        """Add a transaction with one header line and one detail line, both for the same amount."""
        transaction_id = self.header(tran_type, dated, **fields)
        for line_no, is_mainline in enumerate("TF"):
            self.add(
                "transaction_lines",
                transaction_id=transaction_id,
                line_no=line_no,
                is_mainline=is_mainline,
                account_id=self.account(number),
                department_id=department_id,
                amount=Decimal(amount),
            )
        return transaction_id

    def invoice(
        self, customer: str, dated: str, amount, number: str = "4000", **fields
    ) -> int:
        return self.document(
            "CustInvc",
            dated,
            amount,
            number,
            customer_id=self.customer(customer),
            **fields,
        )

    def bill(self, department: str, dated: str, amount, **fields) -> int:
        return self.document(
            "VendBill", dated, amount, "6000", self.unit(department), **fields
        )

    def budget(self, number: str | None, month: str, cell_value, **fields) -> None:
        self.add(
            "budget_lines",
            account_number=number,
            fiscal_year=int(month[:4]),
            **{f"m{month[5:]}": str(cell_value)},
            **fields,
        )

    def deal(
        self, deal_id: int, pulled: str = "2026-05-01", history=(), **properties
    ) -> None:
        """Add one pull of a deal. ``history`` holds (stage, timestamp) pairs, oldest first."""
        entries = [
            {"stage_id": stage, "entered_at": entered_at and utc_timestamp(entered_at)}
            for stage, entered_at in reversed(history)
        ]
        self.add(
            "crm_deals",
            deal_id=deal_id,
            pulled_at=utc_timestamp(pulled),
            stage_history=entries,
            **properties,
        )

    def sales_process(self, pipeline_id: str, **probabilities: str) -> None:
        stages = [
            {
                "stage_id": stage,
                "stage_label": stage.upper(),
                "display_order": order,
                "metadata": {"probability": probability},
            }
            for order, (stage, probability) in enumerate(probabilities.items())
        ]
        self.add(
            "crm_catalog",
            entry_id=next(self._ids),
            pipeline_def={"pipeline_id": pipeline_id, "stages": stages},
        )

    def owner(
        self, owner_id: str, first_name: str | None, last_name: str | None
    ) -> None:
        definition = {
            "owner_id": owner_id,
            "first_name": first_name,
            "last_name": last_name,
        }
        self.add("crm_catalog", entry_id=next(self._ids), owner_def=definition)

    def task(
        self,
        task_id: int,
        due_rule: str | None,
        status: str | None,
        updated: str = "2026-05-01",
        **fields,
    ) -> None:
        row = {
            "update_id": next(self._ids),
            "subsidiary_id": 1,
            "close_month": day("2026-04"),
            "phase": "Close",
        } | fields
        self.add(
            "close_task_log",
            task_id=task_id,
            due_rule=due_rule,
            status=status,
            updated_at=utc_timestamp(updated),
            **row,
        )

    def page(
        self,
        object_type: str,
        body: dict | str | None,
        fetched: str = "2026-05-02",
        **fields,
    ) -> None:
        response_id = next(self._ids)
        row = {
            "response_id": response_id,
            "pull_id": response_id,
            "page_no": 0,
            "http_status": 200,
        } | fields
        body_text = json.dumps(body) if isinstance(body, dict) else body
        self.add(
            "api_pages",
            object_type=object_type,
            fetched_at=utc_timestamp(fetched),
            body=body_text,
            **row,
        )

    def records(self, object_type: str, fetched: str, properties_by_id: dict) -> None:
        self.page(
            object_type,
            {
                "results": [
                    {"id": key, "properties": value}
                    for key, value in properties_by_id.items()
                ]
            },
            fetched,
        )
