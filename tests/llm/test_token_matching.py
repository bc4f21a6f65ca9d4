"""Token counts and alignment against the tokeniser libraries applied to whole texts."""

import hashlib
import random
from collections import defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from smogline.llm import text_parts, token_alignment, token_counts, tokens
from tests.conftest import data_dir

SCHEMA = "doc_id bigint, text string, n_tokens string, link int, same int"
ODD = ["", " ", "  ", "a", " a", "a ", "a  b", "a b", "it's  fine\n\n now \t ok", "x\n y\x1c z\x85 w", "Ünï çödé   b  c", "▁ b ▁",
       "日本語。テスト です", "<|endoftext|>", "a <|endoftext|> b<|endoftext|>", "</s> <s> <0x41>", "\x00 \x00", "é ﬁ ½ ²", "😀😀 👩‍👩‍👧 x",
       "word " * 3000, "unbroken" * 4000, " " * 2000 + "x", "aa aaa aaaa aaaaa " * 5, "l'été n'est 's 'S 12,345.67 a_b"]


def mixed(seed: int) -> str:
    r = random.Random(seed)
    return "".join(r.choice([" ", " ", "  ", "\n", "a", "the", "'s", "É", "。", "9", "-", "<|endoftext|>", "▁" if seed % 5 == 0 else "q", "　", "ing"])
                   for _ in range(60))


@pytest.fixture(scope="module")
def texts(spark):
    stored = spark.read.parquet(data_dir("sf0.001") + "/documents.parquet").select("text").limit(60).collect()
    return ODD + [mixed(i) for i in range(80)] + [t for t, in stored] + [None, "a b", "a b"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i if i % 50 else None, t, "x", 1, 2) for i, t in enumerate(texts)], SCHEMA).repartition(4)


def test_parts_join_again_and_batches_hold_everything():
    for text in ODD:
        assert " ".join(text_parts.parts(text)) == text
    assert [x for b in text_parts.byte_batches(ODD, 10) for x in b] == ODD


def test_token_counts_equal_the_library(spark, docs, texts):
    model = tokens.vocabulary(token_counts.BYTE_VOCABULARY)
    whole = Tokenizer.from_str(model)
    lengths = [len(whole.encode(t, add_special_tokens=False)) if t else 0 for t in texts]
    found = token_counts.token_counts(docs, model)
    assert sorted(map(tuple, found.na.fill(-1, "doc_id").collect())) == sorted(
        (i if i % 50 else -1, len((t or "").encode()), n, n > 512) for i, (t, n) in enumerate(zip(texts, lengths)))
    assert token_counts.token_counts(docs.limit(0), model).count() == 0
    # the same when nothing stays remembered
    assert [token_counts.TokenCounter(model, remembered=0).count([t])[0] for t in texts[:40]] == lengths[:40]


def plain_alignment(texts, model, pieces):
    """Links by comparing the byte ranges of all tokens of a text."""
    a_tool, b_tool = Tokenizer.from_str(model), SentencePieceProcessor(model_proto=pieces)
    a_tool.encode_special_tokens = True
    alphabet = token_alignment.byte_level_alphabet()

    def ranges(parts):
        at, out = 0, []
        for part in parts:
            out.append((at, at + len(part)))
            at += len(part)
        return out

    rows, documents = [], defaultdict(int)
    for text in texts:
        a = a_tool.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_tool.encode(text or "")
        a_parts = [bytes(alphabet[c] for c in a_tool.id_to_token(i)) for i in a]
        b_parts = [bytes([int(p[3:5], 16)]) if b_tool.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, map(b_tool.id_to_piece, b))]
        if not text or not b"".join(a_parts) == b"".join(b_parts) == (" " + text).encode():
            rows.append((0, 0, 0, [], ""))
            continue
        ar, br = ranges(a_parts), ranges(b_parts)
        links, j = [], 0
        for i, (start, end) in enumerate(ar):
            while br[j][1] <= start:
                j += 1
            k = j
            while k < len(br) and br[k][0] < end:
                links.append((a[i], b[k]))
                k += 1
        cuts = sorted({e for _, e in ar} & {e for _, e in br})
        groups, begin = [], 0
        a_at, b_at = {e: i + 1 for i, (_, e) in enumerate(ar)}, {e: i + 1 for i, (_, e) in enumerate(br)}
        x = y = 0
        for cut in cuts:
            groups.append(",".join(map(str, a[x:a_at[cut]])) + "|" + ",".join(map(str, b[y:b_at[cut]])))
            x, y = a_at[cut], b_at[cut]
        for link in set(links):
            documents[link] += 1
        rows.append((len(a), len(b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    return [(na, nb, ng, len(links), sum(documents[x] == best[x[0]] for x in links), sum(documents[x] for x in links), digest)
            for na, nb, ng, links, digest in rows]


def test_alignment_equals_plain_version(spark, docs, texts, monkeypatch):
    model, pieces = tokens.vocabulary(token_counts.BYTE_VOCABULARY), token_alignment.piece_model()
    wanted = sorted((i if i % 50 else -1, *row) for i, row in enumerate(plain_alignment(texts, model, pieces)))
    found = token_alignment.token_alignment(docs, model, pieces)
    assert sorted(map(tuple, found.na.fill(-1, "doc_id").collect())) == wanted
    assert sum(row[1] > 0 for row in wanted) > 100 and any(t and row[1] == 0 for t, row in zip(texts, plain_alignment(texts, model, pieces)))
    monkeypatch.setattr("smogline.llm.common.BROADCAST_ROWS", 0)  # pairs are joined by a shuffle
    assert sorted(map(tuple, token_alignment.token_alignment(docs, model, pieces).na.fill(-1, "doc_id").collect())) == wanted
    assert token_alignment.token_alignment(docs.limit(0), model, pieces).count() == 0
