"""The byte-level encoder against the library that the vocabulary file is made for."""

import os

from tokenizers import Tokenizer

from storelens.llm.tokens import Codec, decode, encode


def test_ids_equal_the_library_and_decode_to_the_text():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", " ", "Don't  stop\n\n now ", "x" * 500, "é中😀 \x1c\x85 a", "a<|endoftext|> b", "1234 ½ ..!", "\t\tif a:\n  b"]
    with open(file, encoding="utf-8") as f:
        codec = Codec(f.read())
    library = Tokenizer.from_file(file)
    ids = [*codec.encode(texts)]
    assert [i.tolist() for i in ids] == [library.encode(t, add_special_tokens=False).ids for t in texts]
    assert [codec.decode(i) for i in ids] == texts


def test_a_stored_column_of_ids_turns_back_into_the_texts(spark):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ["", " two  words\n", "é中😀 \x1c a", "a<|endoftext|> b", "x" * 500]
    encoded = encode(spark.createDataFrame([*enumerate(texts)], "doc_id int, text string"), file).drop("text")
    assert {r["doc_id"]: r["text"] for r in decode(encoded, file).collect()} == dict(enumerate(texts))
    nothing = spark.createDataFrame([(None,)], "token_ids array<int>")
    assert decode(nothing, file).first()["text"] is None
