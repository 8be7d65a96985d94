"""All credentials in this file are fake test values."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib

import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tableferry.llm import secret_scan
from tableferry.llm.decoders import DecodedLayer
from tableferry.llm.secret_scan import UNSCANNED, Rule, find_secrets, scan
from tests.llm.helpers import documents, with_extra_columns

KEY = "AKIA" + "MADEUP0123456789"

REFERENCE_RULES = [
    (
        "assign",
        r"""(?ia)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 16),
    ("hex", "[0-9a-f]+", 0, 32),
]


def make_compressed_encoder(compress):
    return lambda text: base64.b64encode(compress(text.encode())).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entities": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "base64": make_compressed_encoder(bytes),
    "base64url": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "mime": lambda text: base64.encodebytes(text.encode()).decode().strip(),
    "gzip": make_compressed_encoder(gzip.compress),
    "zlib": make_compressed_encoder(zlib.compress),
    "zstd": make_compressed_encoder(zstandard.compress),
    "bzip2": make_compressed_encoder(bz2.compress),
    "xz": make_compressed_encoder(lzma.compress),
}


def reference_spans(text, whole_match=False):
    spans = [
        (start, rule_index, f"{kind}:{start}:{end}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
        for start, end in [match.span(0 if whole_match else group)]
    ]
    return [span for *_, span in sorted(spans)]


def covered(text):
    return [
        (finding.kind, text[finding.start : finding.end], finding.layers)
        for finding in scan(text)
    ]


TEXT_FRAGMENTS = [
    "token",
    "PassWord",
    "api_key",
    "ſecret",
    "AKIA",
    "A1B2C3",
    "0123abcd" * 2,
    "%3D",
    *"=: '\n𝄞",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
@settings(deadline=None, max_examples=300)
def test_plaintext_findings_match_reference(text):
    assert [
        f"{kind}:{start}:{end}" for kind, start, end, layers in scan(text) if not layers
    ] == reference_spans(text)


@given(
    st.lists(st.sampled_from(sorted(ENCODERS)), min_size=1, max_size=4),
    st.integers(0, 70),
)
@settings(deadline=None, max_examples=150)
def test_detects_key_in_nested_encodings(encodings, padding):
    encoded = f"{'.' * padding} {KEY} and more"
    for name in encodings:
        encoded = ENCODERS[name](encoded)
    spans = [
        (finding.start, finding.end)
        for finding in scan(f"é𝄞 see {encoded} .")
        if finding.kind == "access"
    ]
    assert spans and all(7 <= start < end <= 7 + len(encoded) for start, end in spans)


def test_spans_map_to_source_text_offsets():
    assert covered("a%20b?token%3Dmade%2Fup%2F1&c") == [
        ("assign", "made%2Fup%2F1", ("url",))
    ]
    assert covered("token%253Dmade%252Fup%252F1 x") == [
        ("assign", "made%252Fup%252F1", ("url", "url"))
    ]
    assert covered(f"𝄞 \\u0041{KEY[1:]}!") == [
        ("access", f"\\u0041{KEY[1:]}", ("unicode",))
    ]
    encode = ENCODERS["base64"]
    assert covered(f"x {encode(f'six.. {KEY}X end')}") == [
        ("access", encode(f"{KEY}X"), ("base64",))
    ]


def test_reports_each_occurrence_of_encoded_secret():
    encoded = ENCODERS["gzip"](f"{KEY} " * 20)
    assert [finding.start for finding in scan(f"{encoded} {encoded}")] == [
        0,
        len(encoded) + 1,
    ]


def test_decoding_depth_is_unlimited():
    findings = scan(f"password%{'25' * 60}3Dmade-up-value")
    assert [finding.layers for finding in findings if finding.kind == "assign"] == [
        ("url",) * 61
    ]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan,
        "url_layers",
        lambda text: [DecodedLayer("url", text, lambda *span: span)],
    )
    assert covered(f"see {KEY}") == [("access", KEY, ())]


def test_decompression_bomb_is_reported_as_unscanned():
    bomb = ENCODERS["gzip"](" " * 2_000_000 + KEY)
    assert [finding.kind for finding in scan(bomb, max_unpacked_bytes=10_000)] == [
        UNSCANNED
    ]
    assert [finding.kind for finding in scan(bomb)] == ["access"]


def test_scans_readable_prefix_of_truncated_stream():
    assert [
        finding.layers for finding in scan(ENCODERS["gzip"](f"{KEY} " * 20)[:-12])
    ] == [("base64", "gzip")]


def test_benign_and_malformed_encodings_produce_no_findings():
    assert (
        scan(
            " ".join(
                encode("nothing to see here, at 100% \\o/")
                for encode in ENCODERS.values()
            )
        )
        == []
    )
    assert scan("%zz % \\u12 \\UFFFFFFFF \\ud800 &#9999999; ==== " + "A" * 21) == []


def test_find_secrets_handles_edge_cases_and_custom_rules(spark):
    long_text = "plain words " * 300_000 + KEY
    docs_df = with_extra_columns(
        documents(spark, [(1, None), (2, ""), (3, KEY), (3, KEY), (None, long_text)]),
        "found kind",
    )
    findings_df = (
        docs_df.select("doc_id", find_secrets("text").alias("found"))
        .orderBy("doc_id")
        .select("doc_id", "found.start")
    )
    assert findings_df.collect() == [
        (None, [3_600_000]),
        (1, []),
        (2, []),
        (3, [0]),
        (3, [0]),
    ]
    pin_findings = find_secrets("text", [Rule("pin", re.compile(r"\d+"), min_length=4)])
    assert documents(spark, ["12 3456"]).select(pin_findings).first()[0] == [
        ("pin", 3, 7, [])
    ]
    assert documents(spark, []).select(pin_findings).collect() == []
