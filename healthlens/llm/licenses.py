"""Licence families of paragraphs, by a trained classifier and templates.

The classifier alone decides whether a paragraph is a licence notice and of which
family; templates confirm its answer.  Everything runs as DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from healthlens.session import checkpointed

#: Usual notices of each licence family.  {v} stands for a version number.
TEMPLATES = {
    "apache": ["licensed under the apache license version {v}", "licensed under the apache license version {v} the license you may not use this file except in compliance with the license", "apache license version {v} january 2004"],
    "bsd": ["released under the bsd license", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "licensed under the bsd 3 clause license"],
    "cc-by": ["licensed under cc by {v}", "this work is licensed under a creative commons attribution {v} international license"],
    "cc-by-nc": ["licensed under cc by nc {v}", "this work is licensed under a creative commons attribution noncommercial {v} international license"],
    "cc-by-sa": ["licensed under cc by sa {v}", "this work is licensed under a creative commons attribution sharealike {v} international license"],
    "gpl": ["licensed under the gnu general public license version {v}", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "released under the gpl v{v}"],
    "mit": ["released under the mit license", "licensed under the mit license", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"],
    "mpl": ["this source code form is subject to the terms of the mozilla public license v {v}", "licensed under the mozilla public license version {v}"],
    "proprietary": ["all rights reserved", "copyright all rights reserved no part of this publication may be reproduced"],
    "public-domain": ["released into the public domain", "this is free and unencumbered software released into the public domain", "dedicated to the public domain under cc0 {v}"],
}
#: Short identifiers of the same licences, as they stand in file headers.
IDENTIFIERS = {
    "apache": ["apache 2 0"], "bsd": ["bsd 2 clause", "bsd 3 clause"], "cc-by": ["cc by 3 0", "cc by 4 0"], "cc-by-nc": ["cc by nc 4 0"],
    "cc-by-sa": ["cc by sa 3 0", "cc by sa 4 0"], "gpl": ["gpl 2 0 only", "gpl 3 0 or later"], "mit": ["mit"], "mpl": ["mpl 2 0"],
    "public-domain": ["cc0 1 0", "unlicense"],
}
#: Notices of licences outside these families, which teach the unknown class.
OTHER_LICENCES = [
    "eclipse public license", "european union public licence", "artistic license", "boost software license", "zlib license", "isc license",
    "open font license", "university of illinois license", "academic free license", "server side public license", "business source license",
    "license", "license agreement",
]
OTHER_NOTICES = ["distributed under the {l} {v}", "licensed under the {l} version {v}", "released under the {l}", "this work is licensed under the {l} {v}", "licensed under the terms of the {l}"]
#: Sentences with the words of notices that are none.
ORDINARY = [
    "we released it to the public", "the software is free of charge for every source", "this work is the property of the public library",
    "she was granted permission to work without conditions", "all rights and duties of the parties remain", "a driver must carry the license at all times",
    "version {v} of the program was released in january", "the domain of the function is public", "he works under the terms of the general agreement",
]
UNKNOWN = "unknown"
VERSIONS = ["", "1.0", "2.0", "3.0", "4.0"]
SAMPLE = 3000
#: Paragraphs end at blank lines and at line ends that also end a sentence.
PARAGRAPH_END = r"\n[ \t\r]*\n\s*|(?<=[.!?])[ \t\r]*\n"


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(text), F.lit("[a-z]+|[0-9]+"), F.lit(0))


def _grams(words: Column) -> Column:
    """The distinct words and pairs of neighbouring words."""
    pairs = F.zip_with(F.slice(words, F.lit(1), F.greatest(F.size(words) - 1, F.lit(0))), F.slice(words, F.lit(2), F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.concat(words, pairs))


def _notices() -> list[tuple[str, str]]:
    """(family, text) of all notices with a known answer."""
    rows = [(family, t.format(v=v)) for family, ts in TEMPLATES.items() for t in ts for v in (VERSIONS if "{v}" in t else [""])]
    for family, names in IDENTIFIERS.items():
        rows += [(family, t.format(n=n)) for n in names for t in ("spdx license identifier {n}", "license {n}", "{n} license")]
        rows += [(family, n) for n in names if " " in n for _ in range(2)]
    return rows + [(UNKNOWN, t.format(l=l, v=v)) for l in OTHER_LICENCES for t in OTHER_NOTICES for v in ("", "2.0")]


@dataclass
class LicenseModel:
    """Per n-gram the weights of all families, the families' constants, and the
    probability below which a notice's family stays unknown.  The first family
    is that of text that is no notice."""

    weights: dict[str, list[float]]
    constants: list[float]
    families: list[str]
    threshold: float

    def needed(self) -> list[str]:
        """N-grams of which every notice has at least one.

        A text is a notice only if its n-grams add more to some family than that
        family lacks.  The weakest ones, which cannot do so all together, are left out.
        """
        lacks = min(self.constants[0] - c for c in self.constants[1:])
        gains = sorted((max(w[1:]) - w[0], gram) for gram, w in self.weights.items() if max(w[1:]) > w[0])
        total, strong = 0.0, []
        for gain, gram in gains:
            total += gain
            if total >= lacks:
                strong.append(gram)
        return strong


def fit_licenses(docs: DataFrame, text_col: str = "text", sample: int = SAMPLE, strictness: float = 0.01) -> LicenseModel:
    """Sparse logistic regression on notices of known and of other licences, and on
    paragraphs that are none.

    The first paragraphs of `sample` documents, chosen by hash, teach how other text reads; those
    with a notice's usual words are left out.  The threshold of the unknown class is the
    score that lets through at most `strictness` of mutilated notices (every
    other word removed), whose family nobody could name with certainty.
    """
    spark = docs.sparkSession
    first = F.substring(F.split(text_col, "\n", 2)[0], 1, 400)
    chosen = docs.select(F.xxhash64(text_col).alias("draw"), first.alias("text")).where("text <> '' and not lower(text) rlike 'licen|copyright|public domain|rights reserved|spdx'")
    # A slice of the hashes that holds a few times the sample, so that few rows are sorted.
    share = min(1.0, 4 * sample / max(1, docs.count()))
    few = chosen.where(F.pmod("draw", F.lit(1_000_000)) < int(share * 1_000_000) + 1).distinct()
    texts = [r.text for r in few.orderBy("draw", "text").limit(sample).collect()]
    rows = _notices() + [("", t.format(v=v)) for t in ORDINARY for v in VERSIONS] + [("", t) for t in texts]
    examples = spark.createDataFrame(rows, "family string, text string").select("family", _grams(_words(F.col("text"))).alias("grams")).transform(checkpointed)
    vocabulary = CountVectorizer(inputCol="grams", outputCol="features", binary=True, minDF=1.0).fit(examples.where("family <> ''"))
    families = ["", *TEMPLATES, UNKNOWN]
    numbered = vocabulary.transform(examples).withColumn("label", F.array_position(F.array(*map(F.lit, families)), F.col("family")).cast("double") - 1)
    fitted = LogisticRegression(family="multinomial", regParam=0.001, elasticNetParam=0.1, maxIter=80).fit(numbered)
    table = fitted.coefficientMatrix.toArray().T
    weights = {gram: [float(x) for x in row] for gram, row in zip(vocabulary.vocabulary, table) if row.any()}
    model = LicenseModel(weights, [float(x) for x in fitted.interceptVector], families, 0.5)
    half = [(" ".join(t.split()[::2]),) for family, t in _notices() if family != UNKNOWN and len(t.split()) > 3]
    scores = sorted(r[0] for r in spark.createDataFrame(half, "text string").select(_best(model, F.col("text"))["share"]).collect())
    model.threshold = min(0.8, max(0.4, scores[int(len(scores) * (1 - strictness)) - 1]))
    return model


def _best(model: LicenseModel, paragraph: Column) -> Column:
    """Of a paragraph: the probability that it is a notice, the likeliest family of
    one and that family's share of it."""
    known = F.array_intersect(_grams(_words(paragraph)), F.array(*map(F.lit, model.weights)))
    table = F.create_map(*[x for gram, row in model.weights.items() for x in (F.lit(gram), F.array(*map(F.lit, row)))])
    sums = F.aggregate(
        F.transform(known, lambda g: F.element_at(table, g)), F.array(*map(F.lit, model.constants)), lambda acc, row: F.zip_with(acc, row, lambda a, b: a + b)
    )

    def shares(sums: Column) -> Column:
        highest = F.array_max(sums)
        return F.transform(sums, lambda s, i: F.struct(F.exp(s - highest).alias("share"), i.alias("family")))

    def answer(odds: Column) -> Column:
        notice = F.aggregate(F.slice(odds, 2, len(model.families)), F.lit(0.0), lambda acc, o: acc + o["share"])
        top = F.array_max(F.slice(odds, 2, len(model.families)))
        return F.struct(
            (notice / (notice + odds[0]["share"])).alias("notice"), F.get(F.array(*map(F.lit, model.families)), top["family"]).alias("family"),
            F.coalesce(F.try_divide(top["share"], notice), F.lit(0.0)).alias("share"),
        )

    # Each step is computed once, as the one element of an array.
    return F.transform(F.transform(F.array(sums), shares), answer)[0]


def license_scan(docs: DataFrame, model: LicenseModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per paragraph that the model takes for a licence notice:
    (`id_col`, paragraph, family, share, confirmed).

    Paragraphs are counted from 0; see PARAGRAPH_END.  `family` is "unknown" for other licences and below the
    model's threshold, and `confirmed` tells whether the paragraph holds all
    words of one of the family's templates in order, apart from versions.  Null
    and empty texts have no paragraphs; repeated rows are repeated.
    """
    pattern = "|".join(sorted(model.needed()))
    paragraphs = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, PARAGRAPH_END)).alias("paragraph", "text"))
    possible = F.regexp_replace(F.lower("text"), "[^a-z0-9]+", " ").rlike(rf"\b(?:{pattern})\b") if pattern else F.lit(True)
    scored = paragraphs.where(possible).withColumn("best", _best(model, F.col("text"))).where("best.notice > 0.5")

    def plain(text: str) -> str:
        return " " + " ".join(w for w in text.replace("v{v}", "v").replace("{v}", " ").split() if not w.isdigit()) + " "

    words = F.concat(F.lit(" "), F.array_join(F.filter(_words(F.col("text")), lambda w: ~w.rlike("^[0-9]+$")), " "), F.lit(" "))
    confirmed = F.lit(False)
    for family, texts in TEMPLATES.items():
        names = IDENTIFIERS.get(family, [])
        known = [*map(plain, texts), *[plain(n) for n in names if len(plain(n).split()) > 1], *[plain(f"spdx license identifier {n}") for n in names]]
        confirmed = F.when(F.col("best.family") == family, F.exists(F.array(*map(F.lit, known)), lambda t: words.contains(t))).otherwise(confirmed)
    sure = F.col("best.share") >= model.threshold
    return scored.select(
        F.col("id").alias(id_col), "paragraph", F.when(sure, F.col("best.family")).otherwise(UNKNOWN).alias("family"), F.col("best.share").alias("share"),
        (sure & confirmed).alias("confirmed"),
    )
