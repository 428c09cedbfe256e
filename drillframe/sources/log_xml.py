"""Extract log blocks from XML well-log documents.

Spark's XML functions are unsuitable here: ``from_xml`` requires fixed nesting and does not
distinguish namespaces, and ``xpath`` fails the whole job on one malformed document. Instead, the
standard library parser extracts the raw text, and everything else uses Spark expressions.
"""

import re
from xml.etree import ElementTree

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

_DECLARED_ENCODING = re.compile(
    rb"""<\?xml\s[^>]*?encoding\s*=\s*["']([A-Za-z][\w.-]*)"""
)
_SLICE_BYTES = 1 << 20
_BLOCK_TYPE = pa.struct({"header": pa.string(), "data": pa.list_(pa.string())})
_DOCUMENT_TYPE = pa.struct(
    {
        "root_name": pa.string(),
        "namespace": pa.string(),
        "logs": pa.int32(),
        "blocks": pa.list_(_BLOCK_TYPE),
    }
)


def parse_log_xml(xml: Column) -> Column:
    """Parse a document into a struct of ``root_name``, ``namespace``, ``logs`` and ``blocks``.

    A block is a ``log/logData`` element at any depth below the root, in the root's namespace. Its
    ``header`` is the text of its first ``mnemonicList`` child, or null if it has none, and ``data``
    lists the text of each ``data`` child. All fields are null for a malformed document.

    ``xml`` may be a string column, or binary in the encoding that each document declares.
    """
    return F.arrow_udf(_parse_document_batch, from_arrow_type(_DOCUMENT_TYPE))(xml)


def _parse_document_batch(documents: pa.Array) -> pa.Array:
    """Parse documents into Arrow in chunks, since Python objects use several times the memory."""
    chunks, parsed_docs, chunk_bytes = [], [], 0
    for document, length in zip(
        documents, pc.binary_length(documents).to_pylist(), strict=True
    ):
        parsed_docs.append(_parse_document(document))
        chunk_bytes += length or 0
        if chunk_bytes >= _SLICE_BYTES:
            chunks.append(pa.array(parsed_docs, _DOCUMENT_TYPE))
            parsed_docs, chunk_bytes = [], 0
    return pa.concat_arrays([*chunks, pa.array(parsed_docs, _DOCUMENT_TYPE)])


def _parse_document(document: pa.Scalar) -> dict:
    try:
        root = _parse_xml_root(document.as_py() or "")
    except (ElementTree.ParseError, LookupError, ValueError):
        # LookupError and ValueError mean the document could not be decoded.
        return {}
    qualifier, brace, root_name = root.tag.rpartition("}")
    tag_prefix = qualifier + brace
    logs = [log for log in root.iter(tag_prefix + "log") if log is not root]
    log_children = {child for log in logs for child in log}
    blocks = [
        block for block in root.iter(tag_prefix + "logData") if block in log_children
    ]
    return {
        "root_name": root_name,
        "namespace": qualifier[1:] or None,
        "logs": len(logs),
        "blocks": [
            {
                "header": next(
                    iter(_child_texts(block, tag_prefix + "mnemonicList")), None
                ),
                "data": _child_texts(block, tag_prefix + "data"),
            }
            for block in blocks
        ],
    }


def _parse_xml_root(document: str | bytes) -> ElementTree.Element:
    """Decode with the declared encoding, then parse; the parser supports few multi-byte encodings."""
    if isinstance(document, bytes) and (
        encoding_match := _DECLARED_ENCODING.match(document)
    ):
        document = document.decode(encoding_match[1].decode())
    return ElementTree.fromstring(document)


def _child_texts(parent: ElementTree.Element, tag: str) -> list[str]:
    return [child.text or "" for child in parent if child.tag == tag]
