"""What only the grant XML says about a patent: description, national class, application date and claims."""

from __future__ import annotations

import re
import xml.etree.ElementTree as ET
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from grantlens.llm.words import slices
from grantlens.operators.dedup import first_by_key
from grantlens.session import stored

BIBLIOGRAPHY = "us-bibliographic-data-grant"


def patent_number(doc_number: Column) -> Column:
    """A document number without the zeros that lead its digits: 07012345 is 7012345, D0712345 is D712345."""
    return F.regexp_replace(doc_number, r"^([^0-9]*)0+(?=[0-9])", "$1")


def _text(element: ET.Element | None) -> str | None:
    """The whole text of an element, without markup; None if missing or empty."""
    return None if element is None else "".join(element.itertext()) or None


def _root(record: str) -> ET.Element | None:
    try:
        return ET.fromstring(record)
    except ET.ParseError:
        return None


def fields_in_slices(
    batches: Iterator[pa.RecordBatch], fields: Callable[[str], tuple], kinds: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """(chunk_id, doc_index, record) with ``fields`` of each record in place of its text.

    A batch can hold thousands of long records, so their fields are handed on after every few megabytes.
    """
    for part in chain.from_iterable(slices(b, "record") for b in batches):
        columns = zip(*(fields(record.as_py()) for record in part.column("record")), strict=True)
        found = [pa.array(c, kind) for c, kind in zip(columns, kinds.types, strict=True)]
        yield pa.record_batch([part.column("chunk_id"), part.column("doc_index"), *found], ["chunk_id", "doc_index", *kinds.names])


def _with_fields(records: DataFrame, fields: Callable[[str], tuple], ddl: str, kinds: pa.Schema) -> DataFrame:
    """``place`` of each record, and its ``fields``; ``ddl`` and ``kinds`` both give their types."""
    places = records.select("chunk_id", "doc_index", "record")
    schema = T.StructType([*places.schema[:2], *T.StructType.fromDDL(ddl)])
    parsed = places.mapInArrow(lambda batches: fields_in_slices(batches, fields, kinds), schema)
    return parsed.select(F.struct("chunk_id", "doc_index").alias("place"), *kinds.names)


TEXTS = pa.schema([(c, pa.string()) for c in ("doc_number", "filing_date", "main_classification", "description")])


def full_texts(record: str) -> tuple:
    """The fields ``TEXTS`` of a record; all None for a malformed one."""
    root = _root(record)
    if root is None:
        return (None,) * 4
    paragraphs = ["".join(p.itertext()) for p in root.iterfind("description/p")]
    return (
        _text(root.find(f"{BIBLIOGRAPHY}/publication-reference/document-id/doc-number")),
        _text(root.find(f"{BIBLIOGRAPHY}/application-reference/document-id/date")),
        _text(root.find(f"{BIBLIOGRAPHY}/classification-national/main-classification")),
        "\n".join(paragraphs) or None,
    )


def patents_with_full_text(patents: DataFrame, records: DataFrame) -> DataFrame:
    """``patents`` with description, application date and national class from their XML records.

    ``records`` comes from ``xml_records.split_records``. A record belongs to the patent with its number;
    of several the first in file order counts. Patents without a record keep their row, with NULLs.
    """
    ddl = "doc_number string, filing_date string, main_classification string, description string"
    parsed = _with_fields(records, full_texts, ddl, TEXTS).withColumn("patent_id", patent_number(F.col("doc_number")))
    ours = stored(parsed.drop("doc_number").where("patent_id IS NOT NULL"), "grant-texts")
    # Only places are compared, so that texts of repeated records aren't shuffled for it.
    first = first_by_key(ours.select("patent_id", "place"), ["patent_id"], "place")
    texts = ours.join(first, ["patent_id", "place"], "left_semi")
    day = F.when(F.col("filing_date").rlike("^[0-9]{8}$"), F.try_to_date("filing_date", "yyyyMMdd"))
    known = patents.select("patent_id", "title", "publication_date", "cpc_section")
    return known.join(texts.withColumn("filing_date", day), "patent_id", "left").select(
        "patent_id", "title", "description", "filing_date", "publication_date", "main_classification", "cpc_section"
    )


CLAIM = pa.struct([("claim_no", pa.int32()), ("claim_text", pa.string()), ("depends_on", pa.list_(pa.int32()))])
CLAIMS = pa.schema([("well_formed", pa.bool_()), ("doc_number", pa.string()), ("claims", pa.list_(CLAIM))])


def claims_of(record: str) -> tuple:
    """The fields ``CLAIMS`` of a record; ``depends_on`` has the places of the claims that a claim refers to."""
    root = _root(record)
    if root is None:
        return False, None, []
    claims = root.findall("claims/claim")
    places: dict[str, set[int]] = {}
    for n, claim in enumerate(claims, 1):
        if "id" in claim.attrib:
            places.setdefault(claim.attrib["id"], set()).add(n)
    rows = []
    for n, claim in enumerate(claims, 1):
        named = (places.get(ref.get("idref"), set()) for ref in claim.iter("claim-ref"))
        rows.append({"claim_no": n, "claim_text": _text(claim), "depends_on": sorted(set().union(*named))})
    number = _text(root.find(f"{BIBLIOGRAPHY}/publication-reference/document-id/doc-number"))
    return True, re.sub(r"^\s+|\s+$", "", number or "") or None, rows


def patent_claims(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(patent_id, claim_no, claim_text, depends_on) for every claim, and the records left out, counted by reason.

    Of several records for one patent the first in file order counts, even if it has no claims.
    """
    claim = "struct<claim_no: int, claim_text: string, depends_on: array<int>>"
    ddl = f"well_formed boolean, doc_number string, claims array<{claim}>"
    parsed = _with_fields(records, claims_of, ddl, CLAIMS).select(
        "place", patent_number(F.col("doc_number")).alias("patent_id"), "well_formed", "claims"
    )
    found = stored(parsed, "grant-claims")
    first = first_by_key(found.where("patent_id IS NOT NULL").select("patent_id", "place"), ["patent_id"], "place")
    first = stored(first, "first-records")
    claims = found.join(first, ["patent_id", "place"], "left_semi").select("patent_id", F.inline("claims"))
    reason = (
        F.when(~F.col("well_formed"), "malformed").when(F.col("patent_id").isNull(), "without number").otherwise("repeated")
    )
    left_out = found.join(first.select("place"), "place", "left_anti").groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).alias("records"))
    return claims, left_out
