import os
import random

import sentencepiece

from fleetreport.llm import piece_transducer
from fleetreport.llm.queries import PIECE_MODEL, tokenizer_file


def odd_texts():
    """Made-up texts that tokenizers are known to treat in special ways."""
    rng = random.Random(1)
    alphabet = "abcXYZ 019 '.,!?\n\t-_éßñÄÿ×÷ªº²½¿\xa0\xad\x85\x00\x1c▁ İıſ漢字かなकि🙂👩‍👩‍👧e\u0301\u2028\ufeff"
    made = ["".join(rng.choices(alphabet, k=rng.randint(1, 60))) for _ in range(400)]
    special = ["<|startoftext|>", "a<|endoftext|>b <|endoftext|><|endoftext|>", "<s> </s> <unk> <0x41>", "It's we'LL DON'T 'S", "''s", "a'scat"]
    return [None, "", " ", "   two  spaces   ", "\n", "▁", "▁▁ ▁", *special, "x" * 5000, " " * 3000, "ab " * 20_000, *made]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, "again", 2)], "doc_id long, text string, n_tokens int")


def test_pieces_equal_the_sentencepiece_library_and_decode_again(spark):
    path, texts = tokenizer_file(PIECE_MODEL), odd_texts()
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    encoded = piece_transducer.encode_documents(frame(spark, texts), path)
    found = {(r.doc_id, r.n_ids): r.ids for r in encoded.collect()}
    for i, text in enumerate(texts):
        ids = None if text is None else library.encode(text)
        assert found[i, len(ids or [])] == ids, repr(text)[:80]
    decoded = {r.doc_id: r.text for r in piece_transducer.decode_documents(encoded.where("doc_id > 0"), path).collect()}
    # The marker for a space is the one character that does not come back as itself.
    assert decoded == {i: None if t is None else t.replace("▁", " ") for i, t in enumerate(texts) if i}


def test_unigram_paths_equal_the_library(tmp_path):
    """A small made-up unigram model, written as a model file and read by both."""
    from sentencepiece import sentencepiece_model_pb2 as pb

    model = pb.ModelProto()
    model.trainer_spec.model_type = pb.TrainerSpec.UNIGRAM
    model.normalizer_spec.add_dummy_prefix = True
    model.normalizer_spec.remove_extra_whitespaces = True
    for text, score, kind in [("<unk>", 0, 2), ("▁", -3, 1), ("a", -4, 1), ("b", -4.5, 1), ("ab", -5, 1), ("ba", -6, 1), ("▁ab", -7, 1), ("aba", -8.25, 1)]:
        model.pieces.add(piece=text, score=score, type=kind)
    path = os.path.join(tmp_path, "unigram.model")
    with open(path, "wb") as file:
        file.write(model.SerializeToString())
    ours, library = piece_transducer.PieceTransducer(path), sentencepiece.SentencePieceProcessor(model_file=path)
    rng = random.Random(2)
    for _ in range(500):
        text = "".join(rng.choices("aabb c", k=rng.randint(0, 12)))
        assert ours.encode(text).tolist() == library.encode(text), text
