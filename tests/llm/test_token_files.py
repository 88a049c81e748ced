"""Token files store fixed-length sequences and support zero-copy reads from any Arrow reader."""

from __future__ import annotations

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.llm.brute_force import pack_token_ids
from tests.llm.corpora import edge_case_rows, documents, generate_text
from tests.support import values
from tillsight.llm.corpus import tokenizer_file
from tillsight.llm.token_files import (
    DocumentEncoder,
    TokenSequences,
    read_token_files,
    write_token_files,
)

ROWS = [(n * 37 % 101, generate_text(n, n * 13 % 170)) for n in range(101)]


@pytest.fixture(scope="module")
def tokenizer():
    return tokenizer_file("word_bpe_49k.json")


@pytest.fixture(scope="module")
def document_ids(tokenizer):
    hf_tokenizer = Tokenizer.from_file(str(tokenizer))
    return [
        [*hf_tokenizer.encode(text, add_special_tokens=False).ids, 1]
        for _, text in sorted(ROWS)
    ]


@pytest.fixture(scope="module")
def folder(sharded, tokenizer, tmp_path_factory):
    folder = tmp_path_factory.mktemp("export") / "a folder's name"
    encoder = DocumentEncoder(tokenizer, end_id=1, by_word=True)
    write_token_files(
        documents(sharded, ROWS), str(folder), encoder, 8, file_tokens=2500
    )
    return folder


def test_round_trip_preserves_document_order_across_tasks_and_files(
    spark, folder, document_ids
):
    assert len(list(folder.glob("*.arrow"))) > 3
    offsets = [sum(map(len, document_ids[:n])) for n in range(len(ROWS))]
    assert sorted(values(read_token_files(spark, str(folder)))) == [
        (n, offsets[n], len(ids), pack_token_ids(ids))
        for n, ids in enumerate(document_ids)
    ]


def test_sequences_are_fixed_length_and_only_padding_is_masked(folder, document_ids):
    sequences = list(TokenSequences(folder))
    assert {(len(ids), len(mask)) for ids, mask in sequences} == {(8, 8)}
    unmasked_ids = [
        token for ids, mask in sequences for token in ids.filter(mask).to_pylist()
    ]
    assert unmasked_ids == [token for ids in document_ids for token in ids]
    assert sum(mask.false_count > 0 for _, mask in sequences) <= len(
        list(folder.glob("*.arrow"))
    )


def test_random_access_is_zero_copy(folder):
    sequences = TokenSequences(folder)
    allocated_before = pa.total_allocated_bytes()
    samples = [sequences[index] for index in (300, 0, -1)]
    assert pa.total_allocated_bytes() <= allocated_before
    assert all(
        not ids.to_numpy(zero_copy_only=True).flags.writeable for ids, _ in samples
    )


def test_file_is_readable_as_arrow_ipc_stream(folder):
    content = min(folder.glob("*.arrow")).read_bytes()
    file_reader = pa.ipc.open_file(content)
    assert file_reader.num_record_batches > 1
    assert file_reader.schema.field("input_ids").type == pa.list_(pa.uint16(), 8)
    assert pa.ipc.open_stream(content[8:]).read_all() == file_reader.read_all()


def test_does_not_overwrite_existing_export(spark, folder, tokenizer):
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, ROWS), str(folder), DocumentEncoder(tokenizer, 1)
        )


def test_preserves_token_ids_above_uint16_range(spark, tokenizer, tmp_path):
    encoder = DocumentEncoder(tokenizer, end_id=70_000)
    write_token_files(documents(spark, [(5, None)]), str(tmp_path), encoder)
    assert values(read_token_files(spark, str(tmp_path))) == [
        (5, 0, 1, pack_token_ids([70_000]))
    ]


def test_per_word_encoding_matches_full_text_encoding(tokenizer):
    word_encoder, text_encoder = (
        DocumentEncoder(tokenizer, 1, by_word) for by_word in (True, False)
    )
    for _, text in edge_case_rows():
        texts = [(text or "").encode()]
        assert (
            word_encoder.encode(texts)[0].tolist()
            == text_encoder.encode(texts)[0].tolist()
        )
