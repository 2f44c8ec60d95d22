from collections import Counter

from kneelab.llm import licences

PROSE = "\n".join(f"The w{i} runs under the table of w{i + 1} and so on." for i in range(40))
# written for the test; none is a template as it stands
NOTICES = {
    "MIT": ["Released under the MIT License.", "MIT License\n\nCopyright (c) 2021 Someone", "// SPDX-License-Identifier: MIT",
            "Permission is hereby granted, free of charge, to any person\nobtaining a copy of this software and associated files, to use it."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0 (the \"License\");\nyou may not use this file.", "Apache License, Version 2.0",
                   "# SPDX-License-Identifier: Apache-2.0", "This library is made available under the Apache\nLicense 2.0."],
    "GPL": ["This work is licensed under the GNU General Public License, version 3.", "SPDX-License-Identifier: GPL-3.0-or-later",
            "You can redistribute it under the terms of the GNU\nGeneral Public License as published by the foundation."],
    "LGPL": ["It comes under the GNU Lesser General Public License, version 2.1.", "SPDX-License-Identifier: LGPL-2.1-or-later",
             "See the terms of the GNU Lesser\nGeneral Public License for more."],
    "AGPL": ["Distributed under the GNU Affero General Public License.", "SPDX-License-Identifier: AGPL-3.0-only"],
    "BSD": ["Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that the following holds.",
            "This tool is available under a BSD 3-Clause License.", "SPDX-License-Identifier: BSD-2-Clause"],
    "CC-BY": ["Licensed under CC BY 4.0.", "All pictures: Creative Commons Attribution 4.0 International."],
    "CC-BY-SA": ["Licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike license."],
    "CC-BY-NC": ["Licensed under CC BY-NC 4.0."],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unknown": ["His driving license ran out.", "Copyright 2020 by the author, all rights reserved.", "The general asked the public for permission.",
                "A license to fish is sold here.", "The library grants no license for its public rooms."],
}


def test_precision_of_every_family(spark):
    rows = [(family, text) for family, texts in NOTICES.items() for text in texts]
    docs = spark.createDataFrame([(i, f"{PROSE}\n\n{t}\n\n{PROSE}", "x", 1) for i, (_, t) in enumerate(rows)] + [
        (100 + i, PROSE.replace("w", f"v{i}"), "x", 1) for i in range(100)], "doc_id long, text string, words string, id int")
    got: dict = {}
    for r in licences.classify(spark, docs).collect():
        got.setdefault(r.doc_id, set()).add(r.family)
    found = {i: (families - {"unknown"} or {"unknown"}) for i, families in got.items()}
    wrong = [(rows[i], families) for i, families in found.items() if families - {rows[i][0], "unknown"}]
    assert not wrong, wrong  # no notice gets a family that it does not name
    right = Counter(rows[i][0] for i, families in found.items() if families == {rows[i][0]})
    assert right == {family: len(texts) for family, texts in NOTICES.items()}


def test_odd_rows(spark):
    notice = "Released under the MIT License."
    rows = [(1, f"{PROSE}\n{notice}"), (1, f"{PROSE}\n{notice}"), (2, None), (None, ""), (None, notice), (3, PROSE * 50 + notice)]
    d = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.paragraph, r.place, r.family) for r in licences.classify(spark, d).collect())
    assert got == [(0, 0, 0, "MIT"), (1, 0, 0, "MIT"), (1, 0, 0, "MIT"), (3, 0, 0, "MIT")]
    assert licences.classify(spark, d.limit(0)).count() == 0


def test_every_ordinary_sentence_counts(spark):
    docs = spark.createDataFrame([(1, PROSE), (2, f"{PROSE}\n\n{PROSE}\nReleased under the MIT License."), (3, None)], "doc_id long, text string")
    ordinary = licences.ordinary_sentences(docs)
    assert ordinary.count() == 3 * 40
    known = len(licences.TEMPLATES) + len(licences.OTHER)
    assert licences.training_rows(ordinary).agg({"n": "sum"}).first()[0] == 3 * 40 + known
