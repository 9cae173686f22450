"""Row-by-row reference implementation of the load rules in plain Python, used to verify the set-based jobs."""

import re
from collections import Counter
from datetime import datetime

from orderloom.schema import INVOICE, INVOICE_LINE, LINE, ORDER, SUPPLIER

_DATE_FORMATS_BY_PATTERN = {
    r"\d{4}-\d\d?-\d\d?": ["%Y-%m-%d"],
    r"\d\d?-\w+-\d{4}": ["%m-%d-%Y", "%d-%b-%Y", "%d-%B-%Y", "%d-%m-%Y"],
    r"\d\d?-\w+-\d\d": ["%m-%d-%y", "%d-%b-%y", "%d-%m-%y"],
    r"\d{8}": ["%Y%m%d", "%m%d%Y", "%d%m%Y"],
    r"\d\d[A-Za-z]{3}\d{4}": ["%d%b%Y"],
}
_ERROR_LOCATIONS = {
    "bad_supplier": "Supplier",
    "bad_order": "Order with reference",
    "bad_line": "Invoice associated to Order with reference",
}


def _is_date(text):
    text = re.sub("[^0-9A-Za-z]+", "-", (text or "").strip(" "))
    for date_format in next(
        (
            formats
            for pattern, formats in _DATE_FORMATS_BY_PATTERN.items()
            if re.fullmatch(pattern, text)
        ),
        [],
    ):
        try:
            return bool(datetime.strptime(text, date_format))
        except ValueError:
            continue
    return False


def _amount(text):
    amount = int("0" + re.sub("[^0-9]", "", text or ""))
    return amount if amount < 10**16 else None


def _is_valid_text(text, max_bytes, required=True):
    return len(text.encode()) <= max_bytes if text else not required


def _get_supplier_name(row):
    return (row["supplier_name"] or "").strip(" ")


def _get_parent_ref(row):
    return next((part for part in row["order_ref"].split("-") if part), "")


def _get_line_identity(row):
    line_number = row["order_ref"].rpartition("-")[2].strip(" ")
    line_number = int(line_number) if re.fullmatch("[0-9]{1,9}", line_number) else None
    return (
        _get_parent_ref(row),
        line_number,
        row["order_description"] or None,
        _amount(row["order_line_amount"]),
    )


def _filter_headers(feed):
    return [row for row in feed if row["order_ref"] and "-" not in row["order_ref"]]


def _filter_lines(feed):
    return [row for row in feed if "-" in (row["order_ref"] or "")]


class ReferenceModel:
    """Minimal ledger state needed to determine each row's load outcome. Feeds must be sorted by ``src_seq``."""

    def __init__(self, stored):
        self.suppliers = Counter(row["name"] for row in stored[SUPPLIER])
        self.orders = Counter(row["order_ref"] for row in stored[ORDER])
        self.line_count = len(stored[LINE])
        self.invoice_count = len(stored[INVOICE])
        order_refs = {row["order_id"]: row["order_ref"] for row in stored[ORDER]}
        invoice_refs = {
            row["invoice_id"]: row["invoice_reference"] for row in stored[INVOICE]
        }
        line_keys = {
            row["order_line_id"]: (
                order_refs.get(row["order_id"]),
                row["order_line_number"],
                row["order_line_description"],
                row["order_line_amount"],
            )
            for row in stored[LINE]
        }
        self.lines = set(line_keys.values())
        self.billed = {
            (line_keys.get(row["order_line_id"]), invoice_refs.get(row["invoice_id"]))
            for row in stored[INVOICE_LINE]
        }

    def counts(self):
        return (
            self.suppliers.total(),
            self.orders.total(),
            self.line_count,
            self.invoice_count,
        )

    def is_good_supplier(self, row):
        phones = [
            *filter(
                None,
                re.split(
                    r"[,.\\]", (row["supp_contact_number"] or "").replace(" ", "")
                ),
            ),
            None,
            None,
        ]
        return (
            _is_valid_text(_get_supplier_name(row), 200)
            and _is_valid_text((row["supp_address"] or "").replace(" -,", ""), 500)
            and _is_valid_text(phones[0], 200)
            and _is_valid_text(phones[1], 200, required=False)
            and _is_valid_text(row["supp_contact_name"], 50)
            and _is_valid_text(row["supp_email"], 100)
        )

    def is_good_order(self, row):
        return (
            self.suppliers[_get_supplier_name(row) or None] == 1
            and _is_valid_text(row["order_ref"], 12)
            and _is_valid_text(row["order_description"], 250)
            and _is_valid_text(row["order_status"], 50)
            and _is_date(row["order_date"])
            and _amount(row["order_total_amount"]) is not None
        )

    def is_good_line(self, row):
        is_valid_invoice = (
            _is_valid_text(row["invoice_reference"], 20)
            and _is_valid_text(row["invoice_status"], 10)
            and _is_valid_text(row["invoice_hold_reason"], 100, required=False)
            and _is_valid_text(row["invoice_description"], 200, required=False)
            and _is_date(row["invoice_date"])
            and _amount(row["invoice_amount"]) is not None
        )
        return (
            self.orders[_get_parent_ref(row)] == 1
            and None not in _get_line_identity(row)
            and _is_valid_text(row["order_description"], 200)
            and _is_valid_text(row["order_status"], 10)
            and (is_valid_invoice or not row["invoice_reference"])
        )

    def add_supplier(self, row):
        self.suppliers[_get_supplier_name(row)] = (
            self.suppliers[_get_supplier_name(row)] or 1
        )
        return True

    def add_order(self, row):
        is_new = not self.orders[row["order_ref"]]
        self.orders[row["order_ref"]] += is_new
        return is_new

    def add_line(self, row):
        line_key = _get_line_identity(row)
        invoice_ref = row["invoice_reference"]
        is_duplicate = (
            (line_key, invoice_ref) in self.billed
            if invoice_ref
            else line_key in self.lines
        )
        if (
            is_duplicate
            and None not in line_key
            and self.orders[_get_parent_ref(row)] == 1
        ):
            return False
        self.lines.add(line_key)
        self.billed.add((line_key, invoice_ref))
        self.line_count += 1
        self.invoice_count += bool(invoice_ref)
        return True

    def _stages(self, feed):
        return (
            (
                "bad_supplier",
                _filter_headers(feed),
                self.is_good_supplier,
                self.add_supplier,
            ),
            ("bad_order", _filter_headers(feed), self.is_good_order, self.add_order),
            ("bad_line", _filter_lines(feed), self.is_good_line, self.add_line),
        )

    def load_strictly(self, feed):
        """Load in strict mode. Return the log message and, if a stage fails, the ``src_seq`` of its invalid rows."""
        for outcome, rows, is_valid, add_row in self._stages(feed):
            snapshot = {
                name: value if isinstance(value, int) else value.copy()
                for name, value in vars(self).items()
            }
            rejected = [row for row in rows if add_row(row) and not is_valid(row)]
            if rejected:
                vars(self).update(snapshot)
                key = (
                    _get_supplier_name(rejected[0])
                    if outcome == "bad_supplier"
                    else min(map(_get_parent_ref, rejected))
                )
                message = f"Migration Failed, Error occurred at {_ERROR_LOCATIONS[outcome]} {key[:50]}"
                return message, {row["src_seq"] for row in rows if not is_valid(row)}
        return "Migration Succeeded", set()

    def load_good_rows(self, feed):
        """Load the valid rows. Return the ``src_seq`` of the invalid rows, and the lines with no matching order."""
        invalid_seqs = set()
        for _, rows, is_valid, add_row in self._stages(feed):
            for row in rows:
                if row["src_seq"] not in invalid_seqs and is_valid(row):
                    add_row(row)
                else:
                    invalid_seqs.add(row["src_seq"])
        return invalid_seqs, [
            row for row in _filter_lines(feed) if not self.orders[_get_parent_ref(row)]
        ]
