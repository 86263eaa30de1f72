"""Rearranged documents against a plain computation, and back."""

import hashlib
import random
import re

import pytest

from roadlens.llm import fill_in_middle


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up texts of all lengths, with marks, other scripts, and doc_ids that are NULL or repeated."""
    rng = random.Random(3)
    odd = [None, "", " ", "a", "word", "a <P> b", "<M>", "<", "<P", "P>", "é\U0001f600中 ß", "a\x00b\n\n c"]
    made = ["".join(rng.choices(["ab", "C", " ", ".", "<", ">", "é", "\U0001f600", "S"], k=rng.randrange(60))) for _ in range(300)]
    rows = [(i, t, 7) for i, t in enumerate(odd + made)] + [(None, "no id here", 1), (1, "an id again", 1), (1, "an id again", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, n long")


def rearranged(doc_id, text):
    """Units, form, sizes and output, as a plain search says."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    digest = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


@pytest.mark.parametrize("piece_units, slice_chars", [(16_384, 1 << 20), (3, 5)])
def test_output_and_restored_text(documents, monkeypatch, piece_units, slice_chars):
    # Small pieces and slices take every text the way of a long one.
    cut = fill_in_middle._cut

    def cut_small(*args):
        usual = fill_in_middle.PIECE_UNITS, fill_in_middle.SLICE_CHARS
        fill_in_middle.PIECE_UNITS, fill_in_middle.SLICE_CHARS = piece_units, slice_chars
        yield from cut(*args)
        fill_in_middle.PIECE_UNITS, fill_in_middle.SLICE_CHARS = usual

    monkeypatch.setattr(fill_in_middle, "_cut", cut_small)
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    given = [(r.doc_id, r.text or "") for r in documents.collect()]
    wanted = [(i, *rearranged(i, text)) for i, text in given]
    order = lambda rows: sorted(rows, key=repr)
    assert order(tuple(r) for r in fill_in_middle.rearrange_documents(documents).collect()) == order(wanted)
    expected = [(*w[:-1], digest(w[-1]), digest(text)) for w, (_, text) in zip(wanted, given)]
    assert order(tuple(r) for r in fill_in_middle.round_trip_digests(documents).collect()) == order(expected)


def test_a_very_long_text_in_pieces(spark):
    text = "One long text, " * 400_000
    got = fill_in_middle.round_trip_digests(spark.createDataFrame([(5, text)], "doc_id int, text string")).first()
    n, form, prefix, middle, output = rearranged(5, text)
    assert tuple(got)[1:5] == (n, form, prefix, middle)
    assert got.output_sha256 == hashlib.sha256(output.encode()).hexdigest()
    assert got.restored_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_documents(documents):
    assert fill_in_middle.round_trip_digests(documents.limit(0)).collect() == []
    assert fill_in_middle.rearrange_documents(documents.limit(0)).collect() == []
