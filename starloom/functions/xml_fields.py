"""Extract named child elements from XML documents in a string column.

Spark's ``xpath_string`` would parse a document once per child and fail the whole job on the first
malformed one, so each document is parsed once in Python, in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_child_texts(
    df: DataFrame, document: str, root_tag: str, child_tags: Mapping[str, str]
) -> DataFrame:
    """Add a string column for each of ``child_tags`` (column name to tag) from the XML column ``document``.

    Tags are case-sensitive and match in any namespace. Each value is the trimmed first text node
    directly inside a matching child of the root. It is null if that text is missing or empty, if
    the document is malformed, or if the root does not match ``root_tag``.
    """
    text_exprs = (
        f"nullif(trim(child_texts[{index}]), '') AS {column}"
        for index, column in enumerate(child_tags)
    )
    parsed_df = df.withColumn(
        "child_texts",
        _extract_child_texts(document, root_tag, list(child_tags.values())),
    )
    return parsed_df.selectExpr("* EXCEPT (child_texts)", *text_exprs)


def _extract_child_texts(
    document: str, root_tag: str, child_tags: Sequence[str]
) -> Column:
    """Return an array column with the text of each child tag.

    The UDF is a closure serialized with the task, so executors do not need this package installed.
    """

    def get_local_name(element: ElementTree.Element) -> str | None:
        return element.tag.rpartition("}")[2] if isinstance(element.tag, str) else None

    def get_first_text(element: ElementTree.Element) -> str | None:
        return element.text or next(
            (child.tail for child in element if child.tail), None
        )

    def parse_children(xml: str) -> list[tuple[str | None, str]]:
        # Keep comments and processing instructions, because they terminate a text node.
        builder = ElementTree.TreeBuilder(insert_comments=True, insert_pis=True)
        try:
            root = ElementTree.fromstring(xml, ElementTree.XMLParser(target=builder))
        except ElementTree.ParseError:
            return []
        children = root if get_local_name(root) == root_tag else ()
        return [
            (get_local_name(child), text)
            for child in children
            if (text := get_first_text(child))
        ]

    def read_batch(documents: pa.Array) -> pa.Array:
        parsed_docs = (
            dict(reversed(parse_children(xml))) if xml else {}
            for xml in documents.to_pylist()
        )
        return pa.array(
            [list(map(text_by_tag.get, child_tags)) for text_by_tag in parsed_docs],
            pa.list_(pa.string()),
        )

    return F.arrow_udf(read_batch, "array<string>")(document)
