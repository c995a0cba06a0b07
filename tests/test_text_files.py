"""The count jobs over plain text files, against counts made by hand."""

from brisa.plans.route_queries import route_count_of_files
from brisa.plans.text_queries import pair_count_of_files


def test_pairs_stay_within_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("ab c\r\nd e\rab c\n\n".encode())
    (tmp_path / "b.txt").write_bytes("Aß\tc-d".encode())
    assert {tuple(r) for r in pair_count_of_files(spark, str(tmp_path)).collect()} == {("ABC", 2), ("DE", 1), ("ASSC D", 1)}


def test_routes_keep_lines_exactly(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"Rome,Oslo\n Rome,Oslo\nRome,Oslo\r\n\nno comma")
    found = {r.line: (r.city, r.n) for r in route_count_of_files(spark, str(tmp_path)).collect()}
    assert found == {"Rome,Oslo": ("Rome", 2), " Rome,Oslo": ("Rome", 1), "": (None, 1), "no comma": (None, 1)}
