from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, documents
from tidesift.llm import queries
from tidesift.llm.token_counts import WordPieceCounter, count_tokens, read_vocabulary

PIECES = st.builds(
    str.__add__, st.sampled_from(["", "##"]), st.text("abc", min_size=1, max_size=4)
)


def count_greedy_pieces(vocabulary: set[str], word: str) -> int:
    n_pieces = 0
    while word:
        match_lengths = [
            size
            for size in range(1, len(word) + 1)
            if "##" * bool(n_pieces) + word[:size] in vocabulary
        ]
        if not match_lengths:
            return 0
        word, n_pieces = word[max(match_lengths) :], n_pieces + 1
    return n_pieces


def get_reference_counts(
    vocabulary: list[str], texts: list
) -> list[tuple[int, int, int]]:
    piece_to_id = {
        piece: piece_id for piece_id, piece in enumerate(["[UNK]", *vocabulary])
    }
    tokenizer = Tokenizer(
        models.WordPiece(piece_to_id, unk_token="[UNK]", max_input_chars_per_word=10**6)
    )
    tokenizer.pre_tokenizer = pre_tokenizers.BertPreTokenizer()
    encodings = [tokenizer.encode(text or "") for text in texts]
    return [
        (len(set(encoding.word_ids)), len(encoding.ids), encoding.ids.count(0))
        for encoding in encodings
    ]


@settings(max_examples=500, deadline=None)
@given(
    st.sets(PIECES, max_size=25),
    st.lists(st.text("abc", min_size=1, max_size=10), min_size=5, max_size=10),
)
def test_automaton_matches_greedy_search(vocabulary, words):
    counter = WordPieceCounter(vocabulary)
    assert [counter.count(word) for word in words] == [
        count_greedy_pieces(vocabulary, word) for word in words
    ]


def test_single_failure_transition_pops_multiple_pieces():
    counter = WordPieceCounter(["a", "abcdx", "##b", "##c", "##cdy", "##dz"])
    assert [
        counter.count(word) for word in ("abcdz", "abcdx", "abcdy", "abc", "abcd", "b")
    ] == [4, 1, 3, 3, 0, 0]


def test_edge_case_counts_match_wordpiece_tokenizer(spark, piece_model):
    vocabulary = read_vocabulary(piece_model)
    texts = [text and text[:500] for text in EDGE_CASE_TEXTS]
    counts_df = count_tokens(documents(spark, texts), vocabulary)
    assert collect_by_doc_id(
        counts_df, "n_words", "n_tokens", "n_unknown"
    ) == get_reference_counts(vocabulary, texts)


def test_counts_very_long_word_with_plain_text_vocabulary(spark, tmp_path):
    (tmp_path / "vocab.txt").write_text("[UNK]\nab\n##ab\n##ababx\n")
    counts_df = count_tokens(
        documents(spark, ["ab" * 10**6, "ab, abab"]),
        read_vocabulary(str(tmp_path / "vocab.txt")),
    )
    assert collect_by_doc_id(counts_df, "n_words", "n_tokens", "n_unknown") == [
        (1, 10**6, 0),
        (3, 4, 1),
    ]


def test_query_matches_wordpiece_tokenizer(spark, data_dir, piece_model, sample_texts):
    actual = collect_by_doc_id(
        queries.word_piece_counts(spark, data_dir), "n_words", "n_tokens", "n_unknown"
    )
    assert actual == get_reference_counts(read_vocabulary(piece_model), sample_texts)
