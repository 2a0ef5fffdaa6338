"""Language identification, the document manifest and whitening against plain versions of themselves."""

import hashlib
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from nearfield.llm import language_id, manifest, whitening

# --- language identification ------------------------------------------------

# Sentences made up for the tests.
SENTENCES = {
    "en": "the cat and the dog were walking through the green garden while it was raining",
    "de": "die katze und der hund gingen durch den grünen garten während es draußen regnete",
}


def _kneser_ney(texts, order, classes):
    """Probability function of an interpolated Kneser-Ney model, the plain way."""
    counts = Counter(tuple(t[i - order + 1 : i + 1]) for t in texts for i in range(order - 1, len(t)))
    levels = [counts]
    for _ in range(order - 1):
        levels.insert(0, Counter(g[1:] for g in levels[0]))

    def probability(gram):
        if not gram:
            return 1 / classes
        seen = levels[len(gram) - 1]
        once, twice = (sum(n == k for n in seen.values()) for k in (1, 2))
        discount = once / (once + 2 * twice) if once and twice else 0.5
        after = [n for g, n in seen.items() if g[:-1] == gram[:-1]]
        if not after:
            return probability(gram[1:])
        own = max(seen.get(gram, 0) - discount, 0) / sum(after)
        return own + discount * len(after) / sum(after) * probability(gram[1:])

    return probability


def test_models_equal_plain_kneser_ney():
    table, order = language_id.letter_classes(), language_id.ORDER
    letters = {lang: language_id.read_letters([s], table) for lang, s in SENTENCES.items()}
    grams = {lang: np.concatenate([g for g, _ in language_id.gram_hashes(*x)]) for lang, x in letters.items()}
    every = np.unique(np.concatenate(list(grams.values())))
    counts = np.array([[np.sum(g == e) for g in grams.values()] for e in every])
    models = language_id.fit_models(list(grams), every, counts)
    text = "\n".join(["a new dog", "Zwölf"])
    bits, size = language_id.cross_entropies([text, "", "7 %"], models, table)
    classes = language_id.read_letters([text], table)[0].tolist()
    for i, x in enumerate(letters.values()):
        probability = _kneser_ney([x[0].tolist()], order, language_id.CLASSES)
        each = [math.log2(probability(tuple(classes[j - order + 1 : j + 1]))) for j in range(order - 1, len(classes))]
        assert bits[0, i] == pytest.approx(-np.mean(each), rel=1e-5)
    assert size.tolist() == [len(classes) - order + 1, 0, 0]


def test_long_texts_are_read_whole(monkeypatch):
    table = language_id.letter_classes()
    texts = [SENTENCES["en"] + " 12 " + SENTENCES["de"], "a", "  b  "]

    def grams():
        return [(g, o) for gs, os in language_id.gram_hashes(*language_id.read_letters(texts, table)) for g, o in zip(gs.tolist(), os.tolist())]

    whole = grams()
    monkeypatch.setattr(language_id, "PIECE", 7)
    assert grams() == whole


def test_languages_are_told_apart_and_odd_texts_are_undetermined(spark):
    rng = np.random.default_rng(3)

    def text(lang):
        return " ".join(rng.permutation(SENTENCES[lang].split())[:8])

    rows = [(i, text(lang), lang) for i, lang in enumerate(["en", "de"] * 60)]
    odd = [(900, None, "en"), (901, "", "de"), (902, "12 %&", "en"), (903, text("de"), None), (903, text("en"), None), (None, text("en"), "en")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    named = language_id.identify(docs, learn=F.col("doc_id") % 4 != 2, calibrate=F.col("doc_id") % 4 == 3).collect()
    assert len(named) == len(rows + odd)
    by_key = {r.doc_id: r for r in named if r.doc_id is not None and r.doc_id < 900}
    assert all(by_key[i].lang_pred == lang and by_key[i].score > 0.9 for i, _, lang in rows if i % 4 == 2)
    assert [(r.lang_pred, r.score) for r in named if r.doc_id in (900, 901, 902)] == [("und", 0.0)] * 3
    assert sorted(r.lang_pred for r in named if r.doc_id == 903) == ["de", "en"]
    nothing = language_id.identify(docs, learn=F.lit(False), calibrate=F.lit(False)).collect()
    assert {(r.lang_pred, r.score) for r in nothing} == {("und", 0.0)}
    assert language_id.identify(docs.limit(0), learn=F.lit(True), calibrate=F.lit(True)).count() == 0


# --- manifest ---------------------------------------------------------------


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(values):
    return _h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def _tree(leaves):
    """(root, siblings of each leaf from the bottom) by going up level by level."""
    paths, level, at = [[] for _ in leaves], leaves, list(range(len(leaves)))
    while len(level) > 1:
        for path, p in zip(paths, at):
            run = level[p - p % 3 : p - p % 3 + 3]
            path.append((run[: p % 3], run[p % 3 + 1 :]))
        at = [p // 3 for p in at]
        level = [_h(*level[i : i + 3]) for i in range(0, len(level), 3)]
    return level[0], paths


def _plain_manifest(rows):
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    groups = [sorted((r for r in rows if r[1] == s), key=lambda r: (r[0], _leaf(r[:3]))) for s in sources]
    trees = [_tree([_leaf(r[:3]) for r in g]) for g in groups]
    root, above = _tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), upper in zip(groups, trees, above):
        for row, path in zip(group, paths):
            folded = _leaf((row[0], row[1], row[3]))
            for before, after in path + upper:
                folded = _h(*before, folded, *after)
            proof = _h(*[d for before, after in path + upper for d in before + after])
            out.append((row[0], _leaf(row[:3]), subroot, root, proof, folded, folded == root))
    return sorted(out)


@pytest.mark.parametrize("levels", [1, 9])
def test_manifest_equals_a_tree_built_level_by_level(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "BLOCK_LEVELS", levels)
    rows = [(i, ["a", "a", "é", None, ""][i % 5], f"text {i}\n", f"text {i}" + "\n" * (i % 2)) for i in range(47)]
    rows += [(1, "a", "text 1\n", "text 1\n"), (60, "lone", None, None), (61, "two", "", None), (62, "two", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, got string").withColumn("group", F.lit(1))
    found = manifest.audit(docs, ["doc_id", "source", "text"], {"text": "got"}, with_proof=True)
    got = found.collect()
    assert sorted(tuple(r)[:7] for r in got) == _plain_manifest(rows)
    assert all(manifest.fold(r.leaf, [tuple(s.split("|")) for s in r.proof]) == r.root for r in got)
    assert manifest.audit(docs.limit(0), ["doc_id", "source", "text"]).count() == 0


# --- whitening --------------------------------------------------------------


@pytest.mark.parametrize("n, m", [(1, 5), (7, 4), (40, 300)])
def test_qd_solver_equals_lapack(n, m):
    a = np.random.default_rng(n).standard_normal((m, n)) * np.linspace(1, 1e-3, n)
    r = np.linalg.qr(a, mode="r")
    diagonal, above, v = whitening.bidiagonalise(np.vstack([r, np.zeros((n - len(r), n))]))
    values = whitening.singular_values(diagonal, above)
    exact = np.linalg.svd(a, compute_uv=False)
    assert values[: len(exact)] == pytest.approx(exact, rel=1e-9)
    top = values[: min(n, m, 16)]
    z = v @ whitening.singular_directions(diagonal, above, top)
    assert np.abs(a.T @ (a @ z) - z * top**2).max() < 1e-12 * top[0] ** 2
    assert np.abs(z.T @ z - np.eye(len(top))).max() < 1e-11


def test_equal_singular_values_get_separate_directions():
    diagonal, above = np.array([3.0, 3, 3, 1, 1, 0]), np.zeros(5)
    z = whitening.singular_directions(diagonal, above, whitening.singular_values(diagonal, above)[:5])
    assert np.abs(z.T @ z - np.eye(5)).max() < 1e-12
    assert np.abs(np.linalg.norm(np.diag(diagonal) @ z, axis=0) - diagonal[:5]).max() < 1e-12


def test_whitened_vectors_have_unit_covariance(spark):
    rng = np.random.default_rng(5)
    base = (rng.standard_normal((60, 4)) @ rng.standard_normal((4, 5))).round(3).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate(base + base[:7] * 3 + odd)] + [(0, base[1]), (None, base[2])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("n", F.lit("other"))
    got = whitening.whiten(vectors, components=3).toPandas()
    kept = [(k, v) for k, v in rows if v is not None and len(v) == 5 and all(e is not None and math.isfinite(e) for e in v)]
    x = np.floor(np.array([v for _, v in kept]) * 64).astype(int) + 1_000_000
    fit = np.unique(x, axis=0)
    values, directions = np.linalg.eigh(np.cov(fit.T, bias=True))
    whitened = (x - fit.mean(0)) @ directions[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    wide = got.assign(row=np.arange(len(got)) // 3).pivot(index="row", columns="component", values="whitened").to_numpy()
    assert np.sort(np.abs(wide), axis=0) == pytest.approx(np.sort(np.abs(whitened), axis=0), abs=1e-8)
    assert sorted(got["deviation"][got["component"] == 1]) == sorted(((len(fit) * x - fit.sum(0)) ** 2).sum(1))
    assert got["explained"][:3].to_numpy() == pytest.approx(values[::-1][:3] / values.sum())
    assert got["identity_error"].max() < 1e-9 and set(got["n"]) == {len(fit)}
    for few in (vectors.limit(0), vectors.where("vec_id = 60")):  # nothing, and one vector alone
        assert whitening.whiten(few).count() == 0
