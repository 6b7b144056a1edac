import hashlib
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starload.llm import fill_middle
from tests.llm.helpers import documents

TEXTS = ["one two  three, four!", "", None, "naïve Straße 東京 🙂 end", "x", "\n", "with <P> marker", "<<S", "a<M", "word " * 30_000,
         "long" * 50_000, "same", "same", *(f"text {i} of <many< parts>S> {i * i}" for i in range(120))]


def expected(doc_id, text):
    text = text or ""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in (0, 8, 16, 24)]
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, text
    a, b = sorted(x % (n + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return doc_id, n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return doc_id, n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_examples_equal_those_of_a_plain_version_and_can_be_undone(spark):
    rows = [*enumerate(TEXTS), (3, "a repeated id"), (None, "no id at all"), (None, None)]
    docs = documents(spark, rows, n="clash", output="clash")
    found = fill_middle.fill_in_middle(docs).withColumn("text", fill_middle.restored(F.col("output"), F.col("form")))
    want = sorted(((*expected(*r), r[1] or "") for r in rows), key=repr)
    assert sorted((tuple(r) for r in found.collect()), key=repr) == want
    assert {w[2] for w in want} == {"plain", "psm", "spm"}


def test_empty_table(spark):
    assert fill_middle.fill_in_middle(documents(spark, [])).count() == 0


@settings(deadline=None)
@given(st.text(alphabet="aZ[`{@ é\n🙂", max_size=80), st.data())
def test_skip_list_finds_every_unit(text, data):
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    widths = fill_middle.unit_widths(text)
    assert widths.tolist() == [len(u) for u in units]
    lanes = fill_middle.skip_list(widths)
    rank = data.draw(st.integers(0, len(units)))
    assert fill_middle.code_points_before(lanes, rank) == sum(map(len, units[:rank]))


@pytest.mark.parametrize("n", [1, 15, 16, 17, 256, 257, 5000])
def test_skip_list_of_several_lanes(n):
    widths = fill_middle.unit_widths(" ab" * n)
    lanes = fill_middle.skip_list(widths)
    assert len(lanes) == 1 + sum(2 * n > 16 ** i for i in (1, 2, 3, 4))
    assert [fill_middle.code_points_before(lanes, r) for r in range(2 * n + 1)] == \
        [r // 2 * 3 + r % 2 for r in range(2 * n + 1)]
