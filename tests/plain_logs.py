"""Well-log XML test data and a plain Python DOM reference parser for computing expected results."""

import math
import re
from dataclasses import dataclass
from datetime import datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from tests.helpers import at


def make_block_xml(header, *records):
    mnemonics = "" if header is None else f"<mnemonicList>{header}</mnemonicList>"
    return f"<logData>{mnemonics}{''.join(f'<data>{text}</data>' for text in records)}</logData>"


def make_log_xml(header, *records):
    return f"<logs><log>{make_block_xml(header, *records)}</log></logs>"


# Synthetic test documents, many of them deliberately malformed.
EDGE_CASE_DOCUMENTS = {
    "a/plain.xml": make_log_xml(
        "Time,Depth, spp ,RES.DEEP,SPP,",
        "2024-01-01T00:00:00.000Z,1.5, 7.1E-05 ,NaN,9,x",
        "\n\t2024-02-30T00:00:00.000+01:00,,n/a\u00a0\u2003",
        "",
        " \u3000",
        "1,2,3,4,5,6,7",
        "2024-01-01T00:00:00.000Z,2",
        "2024-01-01T00:00:00.000Z,2",
        ",3",
    ),
    "a/text.xml": make_log_xml(
        'DEPTH,"REMARK",Tø',
        '1,8" bit &amp; &lt;more&gt;,\\',
        "2,<![CDATA[a<b]]><!-- <data>9</data> -->c,line\nbreak&#13;x",
    ),
    "a/default.xml": (
        '<logs xmlns="urn:a" xmlns:o="urn:o"><log><data>0</data><logData><data>1</data>'
        "<o:mnemonicList>X</o:mnemonicList><mnemonicList>A</mnemonicList>"
        '<mnemonicList>B</mnemonicList><o:data>2</o:data><data xmlns="">3</data><Data>4</Data>'
        "<more><data>5</data></more></logData></log><o:log><logData/></o:log></logs>"
    ),
    "a/prefixed.xml": (
        '\ufeff<?xml version="1.0" encoding="UTF-8"?>\r\n<w:box xmlns:w="urn:a" xmlns:v="urn:a">'
        "<wrap><w:log><v:logData><w:mnemonicList>A,B</w:mnemonicList><v:data>1,2</v:data>"
        "<data>3,4</data></v:logData></w:log></wrap></w:box>"
    ),
    "b/nested.xml": (
        f"<logs><log>{make_block_xml(None, '1')}<log>{make_block_xml('B', '2')}</log>"
        f"{make_block_xml('C', '3')}</log><log/><log>{make_block_xml('', '4')}</log></logs>"
    ),
    "b/blank header.xml": make_log_xml(" ", "1"),
    "b/no-records.xml": make_log_xml("Only,Names"),
    "b/root-is-log.xml": f"<log>{make_block_xml('A', '1')}</log>",
    "b/other.xml": "<trajectories/>",
    "b/cut.xml": make_log_xml("A", "1")[:-3],
    "b/ampersand.xml": make_log_xml("A", "1 & 2"),
    "b/unbound.xml": "<w:logs/>",
    "b/entity.xml": '<!DOCTYPE logs [<!ENTITY e "1,2">]>' + make_log_xml("A,B", "&e;"),
    "b/empty.xml": "",
    "top.xml": make_log_xml("A", "1"),
}
EDGE_CASE_FILES = [
    {
        "file_path": path,
        "well_id": index % 3,
        "modified_at": at(index % 4),
        "xml_text": text,
    }
    for index, (path, text) in enumerate(EDGE_CASE_DOCUMENTS.items())
]


@dataclass
class Block:
    file: dict
    number: int
    status: str
    header: str | None = None
    data: tuple = ()

    @property
    def key(self):
        return self.file["file_path"], self.number

    @property
    def names(self):
        return self.header.split(",") if self.status == "ok" else []

    @property
    def records(self):
        texts = (
            [text.strip() for text in self.data if text.strip()]
            if self.status == "ok"
            else []
        )
        return list(enumerate(texts, start=1))

    @property
    def fitting(self):
        """Records with no more fields than the header, padded with None to the header width."""
        width = len(self.names)
        return [
            (record_no, text, (text.split(",") + [None] * width)[:width])
            for record_no, text in self.records
            if text.count(",") < width
        ]


def parse_root(file):
    try:
        return minidom.parseString(file["xml_text"]).documentElement
    except ExpatError:
        return None


def parse_blocks(files):
    return [block for file in files for block in _parse_file_blocks(file)]


def stock(file):
    root = parse_root(file)
    if root is None:
        return file["file_path"], False, None, None, None, None, None
    blocks = [block for block in _parse_file_blocks(file) if block.number]
    n_logs = len(root.getElementsByTagNameNS(root.namespaceURI, "log"))
    n_elements = sum(len(block.data) for block in blocks)
    return (
        file["file_path"],
        True,
        root.localName,
        root.namespaceURI,
        n_logs,
        len(blocks),
        n_elements,
    )


def expected_csv_lines(files):
    def quote_field(field):
        return (
            '"{}"'.format(field.replace('"', '""'))
            if set(field) & set('"\r\n')
            else field
        )

    return [
        (*block.key, line_no, ",".join(quote_field(field or "") for field in fields))
        for block in parse_blocks(files)
        if block.status == "ok"
        for line_no, fields in enumerate(
            [block.names, *[row[2] for row in block.fitting]]
        )
    ]


def expected_merged_series(files):
    latest_by_key = {}
    for block in parse_blocks(
        sorted(files, key=lambda f: (f["modified_at"], f["file_path"]))
    ):
        path = block.file["file_path"]
        for _, text, fields in block.fitting:
            if fields[0]:
                latest_by_key[path.rpartition("/")[0], block.header, fields[0]] = (
                    text,
                    path,
                )
    return [(*key, *record) for key, record in latest_by_key.items()]


def number(field):
    try:
        value = float(field) if re.fullmatch(r"[ 0-9.eE+-]+", field or "") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_aware_timestamp(field):
    try:
        value = datetime.fromisoformat(field or "")
    except ValueError:
        return None
    return value if value.tzinfo else None


def _parse_file_blocks(file):
    root = parse_root(file)
    if root is None:
        return [Block(file, 0, "malformed")]

    def has_tag(node, name):
        return (node.namespaceURI, node.localName) == (root.namespaceURI, name)

    def get_child_texts(parent, name):
        return [
            "".join(
                part.data for part in child.childNodes if isinstance(part, minidom.Text)
            )
            for child in parent.childNodes
            if has_tag(child, name)
        ]

    blocks = []
    for element in root.getElementsByTagNameNS(root.namespaceURI, "logData"):
        if element.parentNode is not root and has_tag(element.parentNode, "log"):
            header = next(iter(get_child_texts(element, "mnemonicList")), None)
            status = {None: "header_missing", "": "header_empty"}.get(header, "ok")
            blocks.append(
                Block(
                    file,
                    len(blocks) + 1,
                    status,
                    header,
                    get_child_texts(element, "data"),
                )
            )
    return blocks or [Block(file, 0, "no_log")]
