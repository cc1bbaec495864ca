"""Raw TSV scanning and grant XML records."""

import os
import random

from grantlens.operators.clean import CleanTables
from grantlens.sources import sinks
from grantlens.sources.raw import RawTables, land_tsv, scan_raw_tsv, tsv_rows
from grantlens.sources.staged_csv import load_staged_csv


def test_scan_raw_tsv(spark, tmp_folder):
    path = os.path.join(tmp_folder, "g_patent.tsv")
    lines = [
        '"patent_id"\t"patent_date"\t"patent_title"',
        '"7000001"\t2005-01-04\t"A ""quoted"" title"',
        "7000002\t2006-02-07",
        "7000003\t2007-03-06\ttoo\tmany",
        " 7000004 \t2008-04-01\tPlain",
    ]
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    rows = scan_raw_tsv(spark, path).orderBy("line_no").collect()
    assert [r.patent_id for r in rows] == ['"7000001"', "7000002", " 7000004 "]
    assert [r.line_no for r in rows] == [0, 1, 3]
    assert rows[0].patent_title == '"A ""quoted"" title"'
    assert rows[1].patent_title is None


# Made-up grant documents for the test: two good ones and one with a mismatched end tag.
GOOD = (
    '<us-patent-grant><us-bibliographic-data-grant><publication-reference><document-id>'
    "<country>US</country><doc-number>0{n}</doc-number><kind>B2</kind><date>2019021{n}</date>"
    "</document-id></publication-reference><invention-title>Lamp <i>with</i> base</invention-title>"
    '<us-parties role="applicant"><us-party><name>Acme &amp; Co</name></us-party></us-parties>'
    '<us-parties role="inventor"><us-party><name>Ann</name></us-party><us-party><name>Bo</name></us-party></us-parties>'
    "<classification-national><main-classification>G06</main-classification></classification-national>"
    "</us-bibliographic-data-grant></us-patent-grant>"
)
BAD = "<us-patent-grant><us-bibliographic-data-grant><invention-title>x</title></us-bibliographic-data-grant></us-patent-grant>"
HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE us-patent-grant SYSTEM "grant.dtd" [ ]>\n'


def test_json_array_sink(spark, tmp_folder):
    import json

    df = spark.createDataFrame([(2026, 2.0), (2025, 1.0)], "year int, v double")
    sinks.export_json_array(df, os.path.join(tmp_folder, "a"))
    assert json.loads(sinks.read_text_file(spark, os.path.join(tmp_folder, "a"))) == [
        {"year": 2025, "v": 1.0},
        {"year": 2026, "v": 2.0},
    ]
    sinks.export_json_array(df.limit(0), os.path.join(tmp_folder, "b"))
    assert json.loads(sinks.read_text_file(spark, os.path.join(tmp_folder, "b"))) == []



def test_tsv_files_to_clean_tables(spark, tmp_folder, caplog):
    """Made-up bulk files with quotes, a line of too many fields and a missing file."""
    files = {
        "g_patent": [
            "patent_id patent_type patent_date patent_title wipo_kind num_claims withdrawn filename",
            '"1"|utility|2010-05-04|"First title"|B2|3|0|f',
            "2|utility|2010-05-11|Second|B2|3|0|f",
            "2|utility|2012-05-11|Later line of the same patent|B2|3|0|f",
            "3|utility|1999-05-11|Too early|B2|3|0|f",
            "4|utility|2011-01-04|Split|title|B2|3|0|f",
            "5|utility|2011-01-04",
        ],
        "g_cpc_current": [
            "patent_id cpc_sequence cpc_section cpc_class cpc_subclass cpc_group cpc_type",
            "1|0|G|G06|G06F|G06F16/245|inventional",
        ],
        "g_inventor_disambiguated": [
            "patent_id inventor_sequence inventor_id disambig_inventor_name_first disambig_inventor_name_last "
            "gender_code location_id",
            "1|0|a|Ann|Lee|F|",
            "3|0|b|Bob|Ray|M|",
        ],
        "g_patent_abstract": ["patent_id patent_abstract", "2|An abstract."],
    }
    for name, (header, *lines) in files.items():
        header = "\t".join(f'"{c}"' for c in header.split())
        with open(os.path.join(tmp_folder, f"{name}.tsv"), "w") as f:
            f.write("\n".join([header, *(line.replace("|", "\t") for line in lines)]) + "\n")
    rejects = os.path.join(tmp_folder, "rejected")
    t = CleanTables.from_raw(RawTables.read_tsv(spark, tmp_folder, rejects))
    got = {(r.patent_id, r.title, str(r.filing_date), r.cpc_section) for r in t.patents.collect()}
    assert got == {
        ("1", "First title", "2010-05-04", "G"),
        ("2", "Second", "2010-05-11", None),
        ("5", "Unknown Title", "2011-01-04", None),
    }
    assert [tuple(r) for r in t.patent_inventors.collect()] == [("1", "a")]
    assert [r.inventor_id for r in t.inventors.collect()] == ["a"]
    assert [tuple(r) for r in t.g_abstract.collect()] == [("2", "An abstract.")]
    assert t.companies.count() == t.patent_companies.count() == 0
    assert "g_assignee_disambiguated.tsv is missing" in caplog.text
    rejected = spark.read.parquet(os.path.join(rejects, "g_patent")).collect()
    assert [r.line.split("\t")[0] for r in rejected] == ["4"]


def test_line_ends_and_parts_of_tsv_files(spark, tmp_folder):
    """Made-up lines ending at LF, CR or CRLF, in a delivery of two files that both have the header."""
    folder = os.path.join(tmp_folder, "g_patent.tsv")
    os.mkdir(folder)
    parts = {"b": '"patent_id"\t"patent_title"\n4\tx\ty\n\n5\t"a\n', "a": '"patent_id"\t"patent_title"\r1\tA\r\n2\r\r\n3\tC\t\r'}
    for name, text in parts.items():
        with open(os.path.join(folder, name), "w", newline="") as f:
            f.write(text)
    landed = tsv_rows(land_tsv(spark, folder))
    rows = sorted(landed.collect(), key=lambda r: r.line_no)
    assert [r._rejected or (r.patent_id, r.patent_title) for r in rows] == [("1", "A"), ("2", None), "3\tC\t", "4\tx\ty", ("5", '"a')]
    assert [r.patent_id for r in scan_raw_tsv(spark, folder, ["patent_id"]).orderBy("line_no").collect()] == ["1", "2", "5"]


def nasty_strings(n):
    rng = random.Random(4)
    signs = ['"', "\\", ",", "\n", "\r", "\r\n", "a", " ", "\t", "#", "é", " ", "\x00", "﻿", "\\N", "''"]
    return ["".join(rng.choices(signs, k=rng.randrange(7))) for _ in range(n)] + [None, "", "NULL"]


def test_csv_reports_keep_any_string(spark, tmp_folder):
    rows = [(i, a, b, i / 7) for i, (a, b) in enumerate(zip(nasty_strings(400), reversed(nasty_strings(400)), strict=True))]
    df = spark.createDataFrame(rows, "i int, a string, b string, d double")
    assert sorted(map(tuple, sinks.export_csv(df, os.path.join(tmp_folder, "report")).collect())) == rows


def test_staged_csv(spark, tmp_folder):
    """Made-up records with any characters, repeated ids, and records of too many or too few fields."""

    def quoted(v):
        return "" if v is None else '"' + v.replace('"', '""') + '"'

    texts = nasty_strings(120)
    patents = [(t, texts[-i], ["2019-02-28", "2019-02-30", " 2019-02-28", None][i % 4]) for i, t in enumerate(texts)]
    abstracts = [(t, texts[i // 2]) for i, t in enumerate(texts)]
    for name, header, rows in (("patents", "patent_id,title,filing_date", patents), ("abstracts", "patent_id,abstract_text", abstracts)):
        lines = [",".join(map(quoted, r)) for r in rows]
        lines[5:5] = [lines[5] + ',"x"', lines[6] + ",", '"only one field"']
        with open(os.path.join(tmp_folder, name), "w", newline="") as f:
            f.write("\n".join([header, *lines]) + "\n")
    expected = {}
    for t, title, day in patents:
        if t:
            abstract = next((a for i, a in abstracts if i == t), None)
            expected.setdefault(t, (t, title or None, "2019-02-28" if day == "2019-02-28" else None, abstract or None))
    rejects = os.path.join(tmp_folder, "rejects")
    got = load_staged_csv(spark, *(os.path.join(tmp_folder, n) for n in ("patents", "abstracts")), rejects).collect()
    assert {r.patent_id: (*r[:2], r[2] and str(r[2]), r[3]) for r in got} == expected and len(got) == len(expected)
    for name in ("patents", "abstracts"):
        broken = spark.read.parquet(os.path.join(rejects, name)).collect()
        assert len(broken) == 3 and all(r.file.endswith(name) for r in broken)
