"""Nested documents of unknown shape as linked tables."""

from fareline.jobs.loaders import nested_documents_load
from fareline.sources import nested
from fareline.tables import Workspace
from tests.oracle import assert_same


def test_books(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same(nested_documents_load(spark, folder), nested.BOOK_CELLS_SQL, folder)


def test_any_shape(spark, tmp_path):
    # Made-up responses: the second replaces a document of the first, the last three can't be read.
    bodies = ['{"a": {"old": 1}, "b": {"n": 1.50, "N": 7, "o": {"p": {"q": true}}, "l": [[1, 2.0], {"m": [{"x": " é "}, null]}, {}], "z": null}}',
              '{"a": {"n": 12345678901234567890, "row_path": "mine", "e": []}, "c": 5}', '{"a": ', '[1]', None]
    responses = spark.createDataFrame(list(enumerate(bodies)), "response_id bigint, body string")
    ws = Workspace(spark, "nested", root=str(tmp_path / "tables"))
    for _ in range(2):
        names = nested.load_documents(ws, responses, "t")
        assert set(names) == {"t", "t__l", "t__l__value", "t__l__m"}
        cells = {tuple(r) for r in ws.table("cells").collect()}
        assert cells == {
            ("t", "a", "", "n", "12345678901234567890"), ("t", "a", "", "row_path", "mine"), ("t", "c", "", "value", "5"),
            ("t", "b", "", "n", "1.50"), ("t", "b", "", "N", "7"), ("t", "b", "", "o__p__q", "true"),
            ("t__l__value", "b", "0.0", "value", "1"), ("t__l__value", "b", "0.1", "value", "2.0"), ("t__l__m", "b", "1.0", "x", " é ")}
        assert {r[0] for r in ws.table("unreadable").collect()} == {2, 3, 4}
    types = dict(ws.table("t").dtypes)
    assert (types["N"], types["n_2"], types["o__p__q"], types["row_path_2"]) == ("bigint", "string", "boolean", "string")
    lists = ws.table("t__l")
    assert sorted((r["row_path"], r["parent_path"]) for r in lists.collect()) == [("0", ""), ("1", ""), ("2", "")]
    inner = ws.table("t__l__value")
    assert dict(inner.dtypes)["value"] == "double"
    assert inner.join(lists, (inner["parent_path"] == lists["row_path"]) & (inner["document"] == lists["document"])).count() == 2
    nested.load_documents(ws, responses.where("response_id = 1"), "t")
    assert ws.table("t__l").count() == 0 and ws.table("t").count() == 2
    nested.load_documents(ws, responses.limit(0), "t")
    assert ws.table("t").count() == ws.table("cells").count() == 0
