"""Remittance files become payments; every file here is made up for the tests."""

import datetime as dt
import tempfile
from decimal import Decimal

from claimwise.plans.jobs import remittance_file_load
from claimwise.plans.storage import TableStore


def remittance(sets, element="*", segment="~", breaks="\n"):
    """An 835 file: sets of (payer, day, total, claims), claims of (id, paid, patient share, control number, adjustments)."""
    header = ["ISA", "00", " " * 10, "00", " " * 10, "ZZ", "A".ljust(15), "ZZ", "B".ljust(15), "250101", "0000", "^", "00501", "000000001", "0", "P", ":"]
    lines = [header]
    for payer, day, total, claims in sets:
        lines += [["ST", "835", "1"], ["BPR", "I", total, "C", "CHK", *[""] * 11, day], ["TRN", "1", f"T{day}"],
                  ["N1", "PR", "Some payer", "XV", payer], ["N1", "PE", "A clinic", "XX", "1"]]
        for claim, paid, share, control, adjustments in claims:
            lines.append(["CLP", claim, "1", "100", paid, share, "12", control])
            lines += [["CAS", *a] for a in adjustments]
        lines.append(["SE", "9", "1"])
    lines.append(["IEA", "1", "1"])
    return "".join(element.join(line) + segment + breaks for line in lines)


def write(folder, name, text):
    with open(f"{folder}/{name}", "w", newline="") as f:
        f.write(text)


def test_balanced_sets_are_added_and_the_others_kept_out(spark):
    folder, root = tempfile.mkdtemp(prefix="remittances-"), tempfile.mkdtemp(prefix="remitted-")
    good = ("P Y ", "20250102", "7.5", [
        ("C1 ", "10", "", "A1", [("CO", "45", "3", "1", "97", "2.25"), ("PR", "1", "50")]), ("C2", "-2.5", "4", " A2", []),
    ])
    unbalanced = ("PY", "20250201", "11", [("C3", "10", "0", "A3", [])])
    unread = ("PY", "20250202", "10", [("C4", "ten", "0", "A4", [])])
    write(folder, "one.835", remittance([good, unbalanced]))
    write(folder, "again.835", remittance([unread, good], element="|", segment="\n", breaks=""))
    write(folder, "cut.835", remittance([("PY", "20250203", "1", [("C5", "1", "0", "A5", [])])]).partition("SE*")[0])
    write(folder, "note.txt", "not a remittance")

    day = dt.date(2025, 1, 2)
    want = {("A1", "C1 ", "P Y ", day, Decimal("10"), Decimal("5.25"), Decimal("0")), (" A2", "C2", "P Y ", day, Decimal("-2.5"), Decimal("0"), Decimal("4"))}
    for _ in range(2):
        rows = [tuple(r) for r in remittance_file_load(spark, folder, root).collect()]
        assert len(rows) == 2 and set(rows) == want
        store = TableStore(spark, root)
        assert {(r.payment_id, r.payment_method, r.check_eft_number) for r in store.read("payments").collect()} == {
            ("A1", "check", "T20250102"), (" A2", "check", "T20250102")}
        assert store.read("payments").count() == 2
        rejected = [(r.payment_date.day, r.payment_date.month, r.reason) for r in store.read("rejected_remittances").collect()]
        assert sorted(rejected) == [(1, 2, "total differs"), (2, 2, "unreadable amount"), (3, 2, "incomplete")]
