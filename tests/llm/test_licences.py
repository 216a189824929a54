"""Licence notices that training did not see, against sentences that only look like notices."""

import math
import re

import pytest

from telefeat.llm.licences import FAMILIES, find_licences, marks, scan_licences_job, templates, train_classifier
from tests.conftest import data_dir

NOTICES = {
    "apache": ["SPDX-License-Identifier: Apache-2.0", "Licensed to the Foundation under the Apache License, Version 2.0 (the \"License\")",
               "Apache License, Version 2.0, January 2004", "The code in this folder is made available under the Apache License 2.0.",
               "You may not use this file except in compliance with the License."],
    "mit": ["SPDX-License-Identifier: MIT", "MIT License", "The MIT License (MIT)", "This package is distributed under the MIT licence.", "License: MIT", "Everything in this repository is under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"],
    "gpl": ["SPDX-License-Identifier: GPL-2.0-or-later", "GNU GENERAL PUBLIC LICENSE", "License: GNU GPL v2 or later",
            "This file is released under the GNU General Public License v2.", "The plugin is free software under the GNU General Public License, version 2",
            "This program may be used under the terms of the GNU GPL version 3"],
    "lgpl": ["SPDX-License-Identifier: LGPL-2.1-only", "GNU LESSER GENERAL PUBLIC LICENSE",
             "The library is distributed under the GNU Lesser General Public License, version 2.1."],
    "agpl": ["SPDX-License-Identifier: AGPL-3.0-only", "GNU AFFERO GENERAL PUBLIC LICENSE",
             "The server is available under the GNU Affero General Public License v3."],
    "bsd": ["SPDX-License-Identifier: BSD-2-Clause", "BSD 3-Clause License", "Use of this source code is governed by a BSD-style license: the BSD 2-Clause License",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "Distributed under the new BSD license.",
            "The examples may be copied under the terms of the BSD License"],
    "isc": ["SPDX-License-Identifier: ISC", "ISC License",
            "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that"],
    "mpl": ["SPDX-License-Identifier: MPL-2.0", "Mozilla Public License Version 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "epl": ["SPDX-License-Identifier: EPL-2.0", "Eclipse Public License - v 2.0",
            "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"],
    "cc-by": ["Licensed under CC BY 3.0.", "This article is licensed under CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 3.0 Unported License.",
              "Text is available under the Creative Commons Attribution License"],
    "cc-by-sa": ["Photos are licensed under CC BY-SA 4.0.", "Text is available under the Creative Commons Attribution-ShareAlike License"],
    "cc-by-nc": ["Licensed under CC BY-NC 3.0", "This report is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."],
    "public-domain": ["This file has been released into the public domain.", "SPDX-License-Identifier: CC0-1.0", "The author dedicates this work to the public domain"],
    "proprietary": ["Copyright 2019 Example Press. All rights reserved.", "All Rights Reserved"],
}
# Made up for the test.
NEAR_MISSES = """
The MIT License is shorter than most others.|Students at MIT need a license to drive.|Our lawyers spent a week on the Apache License.
The Apache helicopter pilot lost her license.|A seminar on the GNU General Public License starts on Monday.|Why did the GPL divide programmers?
The project was never under the MIT License.|Critics of the Mozilla Public License disagree.|He wrote his thesis about Creative Commons.
The hotel had reserved two rooms.|All tickets must be reserved in advance.|She was shy and reserved.|He gave them permission to enter.
Permission to land was granted at noon.|No permission is needed to visit the park.|The redistribution of seats favoured the north.
A driver's license is required.|The bar lost its liquor license last year.|License plates are made in the prison.|The license number is printed on the card.
A license to kill|The public domain contains many old songs.|Is this painting in the public domain?|Works enter the public domain after seventy years.
The public was not admitted.|Eclipse watchers need no license.|The eclipse was seen by the public.|BSD is a family of operating systems.
How does the BSD license compare with the rest?|The judge quoted the GNU Lesser General Public License.|Copying machines are on the second floor.
Copying from your neighbour is forbidden.|The general public may not enter.|The surgeon general reserved judgment.|The ministry will license new pharmacies.
Poetic licence allows such rhymes.|The television licence costs more this year.|An unlicensed taxi was stopped.|Dog licences were abolished.
The company refused to license its patents.|A licence was issued under the new mining act.|He released the bird under the bridge.
Some firms ban code under the GNU Affero General Public License.|The right to vote is reserved for citizens.|All rights come with duties.
The forest reserve is open to all.|Without permission from her parents she could not go.|The pilot asked for permission to use the runway.
Nobody on the team had read the Eclipse Public License.|Version 3 of the GNU GPL took years to write.|The ISC license fits on one page.
Two chapters deal with the Mozilla Public License and its origins.|Their licensing talks broke down.|The term of the license ended in May.
""".replace("\n", "|").strip("|").split("|")


@pytest.fixture(scope="module")
def classifier(spark):
    return train_classifier(spark.createDataFrame([(i, "The river rose again.\nNobody had seen it so high before.") for i in range(9)], "doc_id bigint, text string"))


def test_notices_are_told_from_near_misses(spark, classifier):
    cases = [(family, text) for family, texts in NOTICES.items() for text in texts] + [(None, text) for text in NEAR_MISSES]
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(cases)], "doc_id bigint, text string")
    got = {(r.doc_id, r.family) for r in find_licences(docs, classifier).collect()}
    want = {(i, family) for i, (family, _) in enumerate(cases) if family}
    wrong = [(cases[i][1], family) for i, family in got - want], [cases[i] for i, _ in want - got]
    assert len(want) >= 50 and len(cases) - len(want) >= 50
    assert len(got & want) >= 0.9 * len(want) and len(got & want) >= 0.9 * len(got), wrong


def test_every_licence_of_a_paragraph_is_found(spark, classifier):
    cases = {
        "Released under MPL 2.0": {"mpl"},
        "Released under the GNU GPL": {"gpl"},
        "Licensed under the MIT License or the Apache License, Version 2.0": {"mit", "apache"},
        "SPDX-License-Identifier: Apache-2.0 OR MIT": {"mit", "apache"},
        "Released under the Mozilla Public License, the GNU General Public License or the GNU Lesser General Public License": {"mpl", "gpl", "lgpl"},
        "Copyright 2019 Example Press, all rights reserved, released under the ISC License": {"isc", "proprietary"},
        "// Licensed under the MIT License or the GNU General\n// Public License": {"mit", "gpl"},
        f"This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public License {'x' * 200}": {"gpl"},
    }
    docs = spark.createDataFrame(list(enumerate(cases)), "doc_id bigint, text string")
    got = {(r.doc_id, r.family) for r in find_licences(docs, classifier).collect()}
    assert got == {(i, family) for i, families in enumerate(cases.values()) for family in families}


def test_no_template_is_passed_over():
    for family in FAMILIES:
        for template in templates(family):
            lacking = len(template) - math.ceil(0.7 * len(template))
            pairs = [p for p in template if not re.search(marks(0.7), p)]
            assert len(pairs) < len(template) - lacking, template


def test_odd_rows(spark, classifier):
    long = "a plain word " * 60_000
    rows = [(1, None), (2, ""), (None, "MIT License"), (4, "MIT License"), (4, "MIT License"), (5, f"{long}\nReleased under the MIT License.\n{long}")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id bigint, text string, family string")
    assert sorted((r.doc_id or 0, r.family) for r in find_licences(docs, classifier).collect()) == [(0, "mit"), (4, "mit"), (4, "mit"), (5, "mit")]
    assert find_licences(docs.limit(0), train_classifier(docs.limit(0))).count() == 0


def test_notices_in_documents(spark):
    lines = {"GNU General Public License, version 3": "gpl", "^All rights reserved": "proprietary", "the MIT License": "mit",
             "CC BY-NC 4.0": "cc-by-nc", "the Apache License, Version 2.0": "apache"}
    docs = spark.read.parquet(f"{data_dir('sf0.01')}/documents.parquet")
    want = {(r.doc_id, lines[x]) for r in docs.collect() for line in (r.text or "").split("\n") for x in lines if re.search(x, line)}
    got = {(r.doc_id, f) for r in scan_licences_job(spark, data_dir("sf0.01")).collect() for f in r.families}
    assert want and got == want
