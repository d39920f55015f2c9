"""Archives round trip: what is written is read back, each repeated payload stored once."""

from hashlib import sha256

from dramatis.llm import warc

SCHEMA = "page_id bigint, url string, html string, block string"


def test_round_trip(spark, tmp_path):
    long = "<p>é\r\n\r\nWARC/1.1\r\n</p>" * 20
    rows = [(i, f"http://example.org/{i}\r\n", long if i % 3 == 0 else "tiny", "x") for i in range(9, 60)]
    rows += [(1, None, None, "x"), (2, "u", "", "x"), (3, "u", "a" * 100, None), (4, "u", "a" * 100, None), (5, "u", "b" * 99, "x"), (6, "u", "b" * 99, "x")]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), path, records_per_file=7)
    records = warc.read_archives(spark, path, with_payload=True)
    got = {r.page_id: r for r in records.collect()}
    assert sorted(got) == sorted(r[0] for r in rows)
    for page, _, html, _ in rows:
        payload = (html or "").encode()
        first = min(p for p, _, h, _ in rows if (h or "") == (html or ""))
        original = None if len(payload) < 100 or first == page else first
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), sha256(payload).hexdigest())
        assert (r.record_type, r.refers_to) == ("response" if original is None else "revisit", original)
        assert r.payload == (html or "" if original is None else None)
    restored = {r.page_id: r.payload for r in warc.restore_payloads(records).collect()}
    assert restored == {page: html or "" for page, _, html, _ in rows}


def test_no_pages(spark, tmp_path):
    path = str(tmp_path / "none")
    warc.write_archives(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archives(spark, path).collect() == []


def test_repeated_rows_and_ids(spark, tmp_path):
    rows = [(3, "a" * 200), (3, "a" * 200), (5, "a" * 200), (5, "a" * 200), (5, "c" * 300), (None, "a" * 200), (None, None)]
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(p, None, h, "x") for p, h in rows], SCHEMA), path)
    got = [(r.page_id, r.payload_bytes, r.refers_to) for r in warc.read_archives(spark, path).collect()]
    assert sorted(got, key=str) == sorted([(3, 200, None), (3, 200, None), (5, 200, 3), (5, 200, 3), (5, 300, None),
                                           (None, 200, None), (None, 0, None)], key=str)


def test_record_ids_tell_pages_with_one_id_apart(spark, tmp_path):
    path = tmp_path / "archives"
    rows = [(5, "u", "a" * 200, None), (5, "u", "b" * 200, None), (7, "u", "b" * 200, None)]
    warc.write_archives(spark.createDataFrame(rows, SCHEMA), str(path))
    records = [fields for file in path.glob("*.gz") for fields, _ in warc.parse_records(file.read_bytes())]
    ids = {f["WARC-Record-ID"] for f in records}
    assert len(ids) == 3 and {f.get("WARC-Refers-To") for f in records} - {None} < ids


def test_very_long_pages(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BATCH_BYTES", 1_000_000)
    texts = {i: chr(97 + i) * 3_000_000 + "\r\n\r\nWARC/1.1" for i in range(4)}
    path = str(tmp_path / "archives")
    warc.write_archives(spark.createDataFrame([(i, None, t, None) for i, t in texts.items()], SCHEMA).coalesce(1), path)
    assert {r.page_id: r.payload for r in warc.read_archives(spark, path, with_payload=True).collect()} == texts
