"""Small made-up documents with odd rows, and a folder that holds them as a table."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_texts(seed: int = 1, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 9))) for _ in range(300)]

    def prose(words: int) -> str:
        return "".join(rng.choice(vocabulary) + rng.choice([" ", " ", " ", ", ", ".\n", " "]) for _ in range(words)).strip()

    passage = prose(70)
    texts: list[str | None] = [None, "", " ", "\n\n", "one", "Two words", "a\tb  c\r\nd\x0be", "no break space wide", "tail ", " head", "x" * 3000]
    texts += ["same word " * 300, "<|endoftext|> kept as it is", "\x01 \x02\x03 marks", "don't, won't.. we'll!", "漢字 かな 混じり文 😀", "İstanbul ΣΟΦΟΣ é"]
    texts += [prose(rng.randint(1, 200)) for _ in range(n)]
    texts += [f"{prose(30)} {passage} {prose(5)}" for _ in range(4)] + [texts[-3]] * 3 + [prose(9000)]
    base = prose(150)
    texts += [base + " " + w for w in ("end", "close", "stop")]
    return texts


def rows(texts, sources=("b", "a", None, "ä")) -> list[tuple]:
    return [(3 * i + (1 << 40) * (i % 7 == 0), t, "en", sources[i % len(sources)], None if t is None else len(t)) for i, t in enumerate(texts)]


def write(spark, folder, data) -> str:
    spark.createDataFrame(data, SCHEMA).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return str(folder)
