"""Secret scan: candidate strings by pattern, false positives removed by a random forest.

Any long run of letters and digits may be a credential, or a file name, a
checksum or a version; so may any value that is assigned to a password or the
like, whatever it is made of, or it is only a placeholder. A forest over the candidate's length, its character
transitions, how much of it is dictionary words, whether it is a path, and the
words around it tells them apart. The trained trees become plain column
expressions, so a scan is one pass over the texts without a join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from soundtrail.llm.texts import read_documents

CONTEXT = 40  # characters before and after a candidate that features look at

# Words common in names of files, settings and services.
DICTIONARY = (
    "account action address admin alpha android api app archive article backup base beta blog book branch build "
    "button cache center change chapter chart class client cloud code color common component config content "
    "control copy core count create current daily data date debug default demo design detail device dev dialog "
    "direct disk document domain download driver edit editor email engine error event example export feature "
    "field file filter final font format frame function game general global graph group guide handler header "
    "help home host html http image import index info input install integration internal international item "
    "java key language layout level library license light line link linux list local login mail main manager "
    "map master media member menu message meta method mobile model module monitor month name network node note "
    "number object office online option order output package page part password path phone photo picture place "
    "platform player plugin point policy post press price print process product profile program project public "
    "query read record release remote report request resource response result review root sample schema screen "
    "script search section security select server service session setting shop simple site size source space "
    "sport standard start state static status stock storage store stream string style summary support system "
    "table target team template test text theme time title token tool type update upload user util value version "
    "video view web week widget window windows word work world year your").split()
COMMON_PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|is|it|al|ar|st|le|se|co|me|de|io|ro|ic|ne|ea|ra|ce|li|ch|ll"
SECRET_CUES = "pass(word|wd|phrase)?|pwd|secret(.?key)?|token|api.?key|access.?key|private.?key|credential|auth|bearer"
HARMLESS_CUES = "commit|sha[0-9]*|md5|checksum|digest|hash|revision|version|uuid|guid|order|isbn|serial|file|page|call|card"

# Runs of eleven or more token characters with a digit among them. Full stops count inside a run, not around it.
TOKEN = (r"(?<![A-Za-z0-9+/_-]\.{0,3})(?=[A-Za-z+/_.-]*+[0-9])(?=[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{9,}[A-Za-z0-9+/_-])"
         r"[A-Za-z0-9+/_-]++(?:\.++[A-Za-z0-9+/_-]++)*+(?:={1,2}(?![A-Za-z0-9+/_.=\"'$<{-]))?")
# The whole value after a secret's name and an equals sign or colon: up to the closing quote, or else up to white
# space, the next parameter of an address or a closing tag, without the punctuation that follows it.
ASSIGNED = (r"""(?<=[=:>"' \t])(?<=[=:>][ \t]{0,3}["']?)"""
            rf"""(?<=(?i:{SECRET_CUES})[0-9_]{{0,4}}["'\]]{{0,2}}[ \t]{{0,3}}[=:>]{{1,3}}[ \t]{{0,3}}["']?)(?![\s"'=:>])"""
            r"""(?:(?<=")(?:\\.|[^"\\\n])++(?=")|(?<=')(?:\\.|[^'\\\n])++(?=')"""
            r"""|(?:(?![.,;:)\]}>"']{0,9}+(?:\s|\z))(?!&\w{1,40}=|</)\S)++)""")
CANDIDATE = f"{ASSIGNED}|{TOKEN}"
LINK = "[\"']?,? \\(?((is|was|as|for|of|the|this|our|my|your|an?) ){0,4}"  # between a value and what it is said to be
# Values that stand for a secret or fetch one: masks, placeholders, variables, calls and type names.
STAND_IN = (r"^(.)\1*$|^[<{\[%]+[A-Za-z_ .-]+[>}\]%]*$|^\$[{(]?[A-Za-z_]+[})]?$|^[A-Za-z_][A-Za-z_.]{2,}[(\[]"
            r"|^(?i:self|this|os|process|config|env|settings|request|args|options|params)[.]"
            r"|^(?i:none|null|nil|true|false|undefined|string|str|text|bytes|int|optional|required|empty|hidden|changeme"
            r"|(your|my|the|some|example)[ _-].*)$")


def _features(value: Column, before: Column, after: Column) -> dict[str, Column]:
    lower, size = F.lower(value), F.length(value)

    def share(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / size
    classes = F.regexp_replace(F.regexp_replace(F.regexp_replace(value, "[a-z]+", "à"), "[A-Z]+", "À"),
                               "[0-9]+", "¹")
    return {
        "length": size.cast("double"),
        "transitions": (F.length(classes) - 1) / size,
        "digits": share("[0-9]"),
        "upper": share("[A-Z]"),
        "separators": share("[/_.-]"),
        "symbols": share("[^A-Za-z0-9+/_.=-]"),
        "stand_in": value.rlike(STAND_IN).cast("double"),
        "variety": F.size(F.array_distinct(F.split(value, ""))) / size,
        "dictionary": 1 - F.length(F.regexp_replace(lower, "|".join(sorted(DICTIONARY, key=len, reverse=True)), "")) / size,
        "common_pairs": F.regexp_count(lower, F.lit(COMMON_PAIRS)) / size,
        "path": (value.rlike(r"/.*/|^/|\.[a-z]{1,4}$") | before.rlike(r"(://|\\|/)$")).cast("double"),
        "assigned": before.rlike(r"""[=:]\s*["']?$""").cast("double"),
        "equals": before.rlike(r"""=["']?$|["']$""").cast("double"),
        "secret_cue": before.rlike(f"(?i)({SECRET_CUES})[^a-z]*$").cast("double"),
        "harmless_cue": before.rlike(f"(?i)({HARMLESS_CUES})[^a-z]*$").cast("double"),
        "secret_after": after.rlike(f"(?i)^{LINK}({SECRET_CUES})").cast("double"),
        "harmless_after": after.rlike(f"(?i)^{LINK}({HARMLESS_CUES})").cast("double"),
    }


def labelled_findings(spark: SparkSession, copies: int = 60) -> DataFrame:
    """Labelled findings ``(value, before, after, label)`` to train on, all made up by rule.

    Every kind of credential and of harmless string occurs ``copies`` times
    with different characters and surroundings.
    """
    # Expressions over: h, pseudo-random lower-case hexadecimal digits, and m, pseudo-random mixed characters.
    named = "array('password=', 'pwd: ', 'secret = \"', 'passwd=\"', 'token: ', 'password: ', 'api_key=')"
    kinds = [
        (1, "concat('AKIA', upper(substr(m, 1, 16)))", "array('key ', 'with ', '', 'and the ', 'AWS ')"),
        (1, "substr(h, 1, 18)", "array('password=', 'pwd: ', 'secret=', 'passwd = \"')"),
        (1, "substr(h, 1, 40)", "array('token = \"', 'api_key: ', 'secret_key = ', 'auth=')"),
        (1, "substr(m, 1, 32)", "array('api_key=', 'token: ', 'client_secret = \"', 'with ', 'use ')"),
        (1, "concat('ghp_', substr(m, 1, 36))", "array('token ', 'login with ', '', 'export T=')"),
        (1, "concat('sk_live_', substr(m, 1, 24))", "array('key ', 'billing ', '', 'STRIPE=')"),
        (1, "concat(substr(m, 1, 20), '/', substr(m, 21, 19))", "array('aws_secret_access_key = ', 'secret: ')"),
        (0, "substr(h, 1, 40)", "array('commit ', 'revision ', 'sha1: ', 'checksum ')"),
        (0, "substr(h, 1, 32)", "array('md5 ', 'hash: ', 'digest=', 'file ')"),
        (0, "concat_ws('-', substr(h, 1, 8), substr(h, 9, 4), substr(h, 13, 4), substr(h, 17, 4), substr(h, 21, 12))",
         "array('request ', 'uuid ', 'id=', 'see ')"),
        (0, "translate(substr(h, 1, 16), 'abcdef', '314159')", "array('card ', 'order ', 'call ', 'the ', 'number ')"),
        (0, "concat_ws('-', w1, w2, cast(id % 90 as string), w3)", "array('read ', 'the ', 'example.com/', 'see ')"),
        (0, "concat(w1, '_', w2, '_', cast(id % 900 as string))", "array('set ', 'the ', 'name=', 'a ')"),
        (0, "concat('src/', w1, '/', w2, cast(id % 9 as string), '/', w3, '.py')", "array('in ', 'file ', 'open ', '')"),
        (0, "concat(w1, w2, cast(2000 + id % 30 as string))", "array('on ', 'the ', 'host=', 'name=')"),
        (0, "concat(repeat('x', cast(8 + id % 9 as int)), '1234')", "array('password=', 'token = ', 'api_key=', 'use ')"),
        (0, "concat_ws('.', w1, w2, 'v1', cast(id % 20 as string), '0')", "array('version ', 'install ', 'the ', '')"),
        (0, "concat('20', substr(translate(h, 'abcdef', '012012'), 1, 2), '-05-17T10.30.00')", "array('at ', 'time=', 'on ')"),
        # Values after a secret's name: passwords of every make, then placeholders, code and prose.
        (1, "concat(w1, cast(id % 90 as string))", named),
        (1, "concat(w1, w2, cast(2000 + id % 30 as string))", named),
        (1, "concat(w1, element_at(array('!', '@', '#', '_', '-'), cast(1 + id % 5 as int)), id % 90)", named),
        (1, "concat(initcap(w1), initcap(w2), initcap(w3))", named),
        (1, "concat(w1, w2)", "array('password=', 'pwd=\"', 'secret = \"', 'passwd=')"),
        (1, "concat(substr(m, 1, 4), element_at(array('!', '@', '#', '$', '&'), cast(1 + id % 5 as int)), substr(m, 5, 3))", named),
        (1, "concat(initcap(w1), element_at(array('!', '@', '#', '*', '?'), cast(1 + id % 5 as int)), id % 90, '!')", named),
        (1, "concat_ws(' ', w1, w2, w3, w4)", "array('password=\"', 'passphrase: \"', 'secret = \"')"),
        (1, "substr(m, 1, cast(6 + id % 5 as int))", named),
        (0, "element_at(array('none', 'null', 'None', 'true', 'False', 'string', 'str', 'required', 'your_password', "
            "'undefined', '********', 'xxxxxx', '...'), cast(1 + id % 13 as int))", named),
        (0, "element_at(array(concat('${', upper(w1), '}'), concat('$', upper(w1)), concat('<', w1, '>'), "
            "concat('get_', w1, '('), concat('config.', w1), concat('{{', w1, '}}'), concat(w1, '.', w2, '(')), "
            "cast(1 + id % 7 as int))", named),
        (0, "w1", "array('password: ', 'secret: ', 'token: ', 'auth: ', 'token = ')"),
        (0, "element_at(array('the', 'a', 'you', 'it', 'never', 'please', 'how', 'use', 'I', 'We', 'must', 'at'), "
            "cast(1 + id % 12 as int))", "array('password: ', 'secret: ', 'token: ', 'credentials: ')"),
    ]
    after = ["array('', '.', ' and more', '', ' is the checksum', ' was the commit', ' is the order number', ' (revision)')",
             "array('', '.', ' and more', '', ' is the password', ' is our api key', ' as token', ', the secret of it')"]
    # Strings that only the words after them tell apart.
    told = [(label, value, "array('', 'the ', 'see ', 'use ')", array) for value in ("substr(h, 1, 40)", "substr(h, 1, 32)")
            for label, array in enumerate((
                "array(' is the checksum', ' was the commit', ' is its hash', ' (revision)')",
                "array(' is the password', ' is our api key', ' as token', ', the secret of it')"))]
    rows = spark.range(copies, numPartitions=1).selectExpr(
        "id", "concat(sha2(cast(id as string), 256), sha2(concat('b', id), 256)) as h",
        "regexp_replace(base64(unhex(concat(sha2(concat('c', id), 256), sha2(concat('d', id), 256)))), '[+/=]', '7') as m",
        *[f"element_at(split('{' '.join(DICTIONARY)}', ' '), cast(1 + pmod(hash(id, {k}), {len(DICTIONARY)}) as int)) as w{k}"
          for k in (1, 2, 3, 4)])
    return reduce(DataFrame.unionAll, [
        rows.selectExpr(f"{value} as value", f"element_at({before}, cast(1 + id % size({before}) as int)) as before",
                        f"element_at({after}, cast(1 + pmod(hash(id, {k}), size({after})) as int)) as after",
                        f"cast({label} as double) as label") for k, (label, value, before, after) in enumerate(
                            [(*kind, after[kind[0]]) for kind in kinds] + told)])


def train_forest(findings: DataFrame, trees: int = 25, depth: int = 6) -> RandomForestClassificationModel:
    """Fit the forest to labelled findings: ``value``, the text ``before`` and ``after`` it, and ``label`` 1 for a secret."""
    named = _features(F.col("value"), F.col("before"), F.col("after"))
    table = findings.select("label", *[c.alias(n) for n, c in named.items()])
    rows = VectorAssembler(inputCols=list(named), outputCol="features").transform(table)
    return RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird").fit(rows)


def forest_probability(forest: RandomForestClassificationModel, features: list[Column]) -> Column:
    """Share of the forest's vote for label 1, as an expression over the features."""
    def vote(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.impurityStats().prob(1.0)))
        split = node.split()
        return F.when(features[split.featureIndex()] <= split.threshold(), vote(node.leftChild())).otherwise(
            vote(node.rightChild()))
    votes = [vote(tree._java_obj.rootNode()) for tree in forest.trees]
    return reduce(Column.__add__, votes) / len(votes)


def with_secrets(documents: DataFrame, forest: RandomForestClassificationModel, threshold: float = 0.5,
                 text_column: str = "text", secrets_column: str = "secrets", redacted_column: str | None = None) -> DataFrame:
    """``documents`` with an array of the secrets in each text.

    Each secret has ``start`` (in characters, from zero), ``value`` and
    ``probability``. ``redacted_column``, when given, gets the text with every
    secret replaced by ``[secret]``; it may be the text column itself. Texts
    without a secret stay as they are, null included.
    """
    text = documents[text_column]
    found = F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0))
    held = documents.withColumn("__found", found).withColumn(
        "__gaps", F.when(F.size("__found") > 0, F.split(text, CANDIDATE, -1)))
    # Where each candidate starts and the text before it, earlier candidates included.
    places = F.aggregate(
        F.arrays_zip(F.col("__gaps").alias("gap"), F.col("__found").alias("value")),
        F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"),
                 F.array().cast("array<struct<start:int,before:string>>").alias("places")),
        lambda done, part: F.struct(
            (done["at"] + F.length(part["gap"]) + F.coalesce(F.length(part["value"]), F.lit(0))).alias("at"),
            F.right(F.concat(done["tail"], part["gap"], F.coalesce(part["value"], F.lit(""))), F.lit(CONTEXT)).alias("tail"),
            F.array_append(done["places"], F.struct(
                (done["at"] + F.length(part["gap"])).alias("start"),
                F.right(F.concat(done["tail"], part["gap"]), F.lit(CONTEXT)).alias("before"))).alias("places")))["places"]
    held = held.withColumn("__places", F.when(F.size("__found") > 0, places))

    def after(i: Column) -> Column:
        parts = (F.get("__gaps", i + 1), F.get("__found", i + 1), F.get("__gaps", i + 2))
        return F.left(F.concat(*[F.coalesce(p, F.lit("")) for p in parts]), F.lit(CONTEXT))
    # Each step works on the elements of the one before it, so a candidate is looked at once whatever their number.
    candidates = F.transform(
        F.arrays_zip(F.col("__found").alias("value"), F.slice("__places", F.lit(1), F.size("__found")).alias("place")),
        lambda c, i: F.struct(c["place"]["start"].alias("start"), c["value"].alias("value"), F.struct(*[
            f.alias(n) for n, f in _features(c["value"], c["place"]["before"], after(i)).items()]).alias("features")))
    names = list(_features(F.lit(""), F.lit(""), F.lit("")))
    scored = held.withColumn("__scored", F.transform(candidates, lambda c: F.struct(
        c["start"].alias("start"), c["value"].alias("value"),
        forest_probability(forest, [c["features"][n] for n in names]).alias("probability"))))
    secrets = F.filter("__scored", lambda s: s["probability"] >= threshold)
    result = scored.withColumn(
        secrets_column, F.coalesce(secrets, F.array().cast("array<struct<start:int,value:string,probability:double>>")))
    if redacted_column:
        redacted = F.array_join(F.transform("__gaps", lambda gap, i: F.concat(gap, F.coalesce(
            F.when(F.get("__scored", i)["probability"] >= threshold, F.lit("[secret]")), F.get("__found", i), F.lit("")))), "")
        result = result.withColumn(redacted_column, F.when(F.size(secrets_column) > 0, redacted).otherwise(text))
    return result.drop("__found", "__gaps", "__scored", "__places")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each secret in the documents: where it is, its length, a digest, and how sure the forest is."""
    scanned = with_secrets(read_documents(spark, tables_dir).select("doc_id", "text"), train_forest(labelled_findings(spark)))
    return (scanned.select("doc_id", F.explode("secrets").alias("secret"))
            .select("doc_id", F.col("secret.start").alias("start"), F.length("secret.value").alias("length"),
                    F.sha2(F.col("secret.value").cast("binary"), 256).alias("secret_sha256"), "secret.probability"))
