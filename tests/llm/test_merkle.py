import zlib
from hashlib import sha256

from pyspark.sql import functions as F

from tessera.llm.merkle import build_manifest, folded, prove, record_digest
from tessera.llm.queries import document_manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def levels(leaves):
    found = [leaves]
    while len(found[-1]) > 1:
        found.append([digest(*found[-1][i:i + 2]) for i in range(0, len(found[-1]), 2)])
    return found


def path(tree, i):
    """Digests before and after the nodes above leaf ``i``."""
    steps = []
    for level in tree[:-1]:
        steps.append((level[i - 1], "") if i % 2 else ("", level[i + 1] if i + 1 < len(level) else ""))
        i //= 2
    return steps


def plain_record(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def fold(leaf, steps):
    for before, after in steps:
        leaf = digest(before, leaf, after)
    return leaf


def test_every_document_of_a_table(spark, small_dir):
    docs = sorted(spark.read.parquet(f"{small_dir}/documents.parquet").collect(), key=lambda r: r.doc_id)
    trees = {}
    for lang in sorted({r.lang for r in docs}, key=lambda g: (g is not None, (g or "").encode())):
        trees[lang] = levels([plain_record(r.doc_id, r.source, r.lang, r.n_chars, r.text) for r in docs if r.lang == lang])
    top = levels([tree[-1][0] for tree in trees.values()])
    expected, seen = [], dict.fromkeys(trees, 0)
    for r in docs:
        tree = trees[r.lang]
        steps = path(tree, seen[r.lang]) + path(top, list(trees).index(r.lang))
        leaf = tree[0][seen[r.lang]]
        seen[r.lang] += 1
        altered = zlib.crc32(str(r.doc_id).encode()) % 7 == 0 and r.n_chars is not None
        now = plain_record(r.doc_id, r.source, r.lang, r.n_chars + 1, r.text) if altered else leaf
        root = fold(now, steps)
        expected.append((r.doc_id, leaf, tree[-1][0], top[-1][0], digest(*(a + b for a, b in steps)), root, root == top[-1][0]))
    assert sorted(tuple(r) for r in document_manifest(spark, small_dir).collect()) == expected
    assert {row[-1] for row in expected} == {True, False}


def test_chosen_records_fetch_what_they_need(spark):
    rows = spark.range(77).select("id", F.when(F.col("id") % 11 > 0, F.concat(F.lit("g"), F.col("id") % 3)).alias("part"))
    records = rows.withColumn("digest", record_digest("id", "part"))
    manifest = build_manifest(records, "digest", "part", ["id"], ["id"], partition_bits=2)  # so that trees take several passes
    groups = [[r.digest for r in records.where(part).orderBy("id").collect()] for part in ("part IS NULL", "part = 'g0'", "part = 'g1'", "part = 'g2'")]
    assert manifest.root == levels([levels(g)[-1][0] for g in groups])[-1][0]
    for chosen in (F.col("row.id").isin(5, 6, 44), F.col("row.id") == 76, None):
        proofs = prove(manifest, chosen).select("row.id", folded(F.col("digest")).alias("root")).collect()
        assert {r.root for r in proofs} == {manifest.root}
        assert len(proofs) == (77 if chosen is None else 3 if proofs[0].id != 76 else 1)


def test_odd_tables(spark, odd_docs):
    def proved(docs):
        records = docs.withColumn("leaf", record_digest(*docs.columns))
        manifest = build_manifest(records, "leaf", "row", ["doc_id"], docs.columns)
        return manifest, prove(manifest).select("row.*", folded(F.col("digest")).alias("root")).collect()

    manifest, found = proved(odd_docs)
    assert len(found) == odd_docs.count() and {r.root for r in found} == {manifest.root}
    # the order of rows doesn't matter
    assert proved(odd_docs.orderBy(F.desc("score")).repartition(5))[0].root == manifest.root
    one, found = proved(odd_docs.limit(1))
    assert [r.root for r in found] == [one.root]
    assert proved(odd_docs.limit(0))[1] == []
