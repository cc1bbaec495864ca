"""Descriptions and claims from grant XML, on made-up documents."""

import datetime

import pyarrow as pa

from grantlens.operators import full_text


def document(number, body="", date="20180301", classes=("G06", "H01")):
    national = "".join(f"<main-classification>{c}</main-classification>" for c in classes)
    return (
        "<us-patent-grant><us-bibliographic-data-grant><publication-reference><document-id>"
        f"<doc-number>{number}</doc-number></document-id></publication-reference><application-reference><document-id>"
        f"<doc-number>1</doc-number><date>{date}</date></document-id></application-reference>"
        f"<classification-national>{national}</classification-national></us-bibliographic-data-grant>{body}</us-patent-grant>"
    )


TEXT = "<description><h>Title</h><p>A &amp; <b>b</b>\n c</p><s><p>inner</p></s><p/><p> last </p></description>"
CLAIMS = (
    '<claims><claim id="c1"><text>One &lt; <i>two</i></text></claim><claim id="c1"/>'
    '<claim id="c3">As in <claim-ref idref="c1">1</claim-ref>, <claim-ref idref="gone">9</claim-ref></claim>'
    '<claim><claim-ref idref="c3"/><claim-ref idref="c3"/></claim></claims>'
)
RECORDS = [
    (2, 0, document("07000001", "<description><p>later</p></description>")),
    (1, 5, document("07000001", TEXT + CLAIMS)),
    (1, 9, document("D0712345", date="20180231", classes=("", "H01"))),
    (1, 7, "<us-patent-grant><cut"),
    (1, 8, "<us-patent-grant/>"),
    (3, 0, document("PP010", "<description><p></p></description>", date="2018-03-01", classes=())),
]


def records(spark):
    return spark.createDataFrame(RECORDS, "chunk_id long, doc_index int, record string")


def test_patents_with_full_text(spark):
    day = datetime.date(2020, 1, 7)
    patents = [(i, "t", "clash", day, day, "clash", "G") for i in ("7000001", "D712345", "PP10", "8")]
    kinds = "patent_id string, title string, description string, filing_date date, publication_date date, main_classification string"
    df = spark.createDataFrame(patents, kinds + ", cpc_section string")
    got = full_text.patents_with_full_text(df, records(spark))
    assert got.columns == df.columns
    assert {r[0]: (r[2], r[3] and str(r[3]), r[5]) for r in got.collect()} == {
        "7000001": ("A & b\n c\n\n last ", "2018-03-01", "G06"),
        "D712345": (None, None, None),
        "PP10": (None, None, None),
        "8": (None, None, None),
    }


def test_patent_claims(spark):
    claims, left_out = full_text.patent_claims(records(spark))
    assert sorted(map(tuple, claims.collect())) == [
        ("7000001", 1, "One < two", []),
        ("7000001", 2, None, []),
        ("7000001", 3, "As in 1, 9", [1, 2]),
        ("7000001", 4, None, [3]),
    ]
    assert dict(map(tuple, left_out.collect())) == {"malformed": 1, "without number": 1, "repeated": 1}


def sizes_handed_on(fields, kinds):
    """Rows and bytes of what comes out for one batch of 400 records with 40 kB of text each."""
    text = "word " * 8000
    long = document("07000001", f"<description><p>{text}</p></description><claims><claim>{text}</claim></claims>")
    batch = pa.record_batch({"chunk_id": range(400), "doc_index": [0] * 400, "record": [long] * 400})
    return [(b.num_rows, b.nbytes) for b in full_text.fields_in_slices(iter([batch]), fields, kinds)]


def test_descriptions_of_a_large_batch_are_handed_on_in_parts():
    sizes = sizes_handed_on(full_text.full_texts, full_text.TEXTS)
    assert sum(rows for rows, _ in sizes) == 400
    assert max(size for _, size in sizes) < 3 << 20


def test_claims_of_a_large_batch_are_handed_on_in_parts():
    sizes = sizes_handed_on(full_text.claims_of, full_text.CLAIMS)
    assert sum(rows for rows, _ in sizes) == 400
    assert max(size for _, size in sizes) < 3 << 20
