"""License family templates and the synthetic training paragraphs generated from them."""

import random
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

UNKNOWN = "unknown"


class LicenseFamily(NamedTuple):
    """The text templates for a license family."""

    names: Sequence[str]
    """License names and aliases."""
    notices: Sequence[str] = ()
    """Excerpts from the license texts and their standard notices."""


def _build_creative_commons_family(code: str, *terms: str) -> LicenseFamily:
    full_names = (f"Creative Commons {term}" for term in terms)
    versioned_names = (f"CC {code} {version}" for version in ("2.0", "3.0", "4.0"))
    return LicenseFamily(
        (
            *full_names,
            *versioned_names,
            f"creativecommons.org/licenses/{code.lower()}/4.0",
        )
    )


# Names and standard notices of widely used public licenses.
LICENSE_FAMILIES = {
    "mit": LicenseFamily(
        ("MIT License", "MIT Licence", "Expat License", "opensource.org/licenses/MIT"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            " software and associated documentation files",
            "The above copyright notice and this permission notice shall be included in all copies"
            " or substantial portions of the Software.",
            "SPDX-License-Identifier: MIT",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD 2-Clause",
            "BSD 3-Clause",
            "BSD-style license",
            "New BSD Licence",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met",
            "Redistributions of source code must retain the above copyright notice, this list of"
            " conditions and the following disclaimer.",
        ),
    ),
    "apache": LicenseFamily(
        (
            "Apache License",
            "Apache License, Version 2.0",
            "Apache 2.0",
            "Apache Software License",
        ),
        (
            "You may obtain a copy of the License at www.apache.org/licenses/LICENSE-2.0",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor license"
            " agreements.",
        ),
    ),
    "gpl": LicenseFamily(
        (
            "GNU General Public License",
            "GNU GPL",
            "GPL-2.0",
            "GPL-3.0",
            "GPLv2",
            "GPLv3",
        ),
        (
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of the GNU General Public License as published by the Free Software Foundation",
        ),
    ),
    "lgpl": LicenseFamily(
        (
            "GNU Lesser General Public License",
            "GNU LGPL",
            "LGPL-2.1",
            "LGPL-3.0",
            "LGPLv3",
        ),
        (
            "This library is free software; you can redistribute it and/or modify it under the"
            " terms of the GNU Lesser General Public License as published by the Free Software"
            " Foundation",
        ),
    ),
    "agpl": LicenseFamily(
        ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"),
        (
            "This program is free software: you can redistribute it and/or modify it under the"
            " terms of the GNU Affero General Public License as published by the Free Software"
            " Foundation",
        ),
    ),
    "mpl": LicenseFamily(
        ("Mozilla Public License", "MPL-2.0", "MPL 1.1"),
        (
            "If a copy of the MPL was not distributed with this file, You can obtain one at",
        ),
    ),
    "cc-by": _build_creative_commons_family(
        "BY", "Attribution", "Attribution 4.0 International"
    ),
    "cc-by-sa": _build_creative_commons_family(
        "BY-SA", "Attribution-ShareAlike", "Attribution-Share Alike"
    ),
    "cc-by-nc": LicenseFamily(
        (
            *_build_creative_commons_family(
                "BY-NC", "Attribution-NonCommercial", "Non-Commercial"
            ).names,
            *_build_creative_commons_family(
                "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
            ).names,
            *_build_creative_commons_family(
                "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
            ).names,
        )
    ),
    "cc-by-nd": _build_creative_commons_family(
        "BY-ND", "Attribution-NoDerivatives", "Attribution-NoDerivs"
    ),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Creative Commons Zero", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
            "has waived all copyright and related or neighboring rights to this work",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Alle Rechte vorbehalten.",
            "Tous droits réservés.",
            "Todos los derechos reservados.",
            "Todos os direitos reservados.",
            "No part of this publication may be reproduced without prior written permission.",
            "Unauthorized copying of this file is strictly prohibited.",
        ),
    ),
}

# Sentence templates with a placeholder for the license name.
_CITATION_TEMPLATES = (
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under a {} license.",
    "This project is distributed under the terms of the {}; see the LICENSE file for details.",
    "Content is available under the {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "Published under the {}, version 3 or any later version.",
)

# Licenses outside the known families, so the model learns that a citation alone implies no family.
_OTHER_LICENCES = (
    "Eclipse Public License",
    "European Union Public Licence",
    "Artistic License 2.0",
    "Boost Software License, Version 1.0",
    "Open Government Licence",
    "GNU Free Documentation License",
    "SIL Open Font License",
    "same terms as the original",
)

# Hard negatives: ordinary sentences that share vocabulary with license texts.
_NON_LICENSE_SENTENCES = (
    "She renewed her driving license at the public office.",
    "Researchers at MIT published a new version of the study.",
    "Der Zug fährt mit Verspätung, und alle warten.",
    "The Apache web server writes one log file for each source.",
    "The gnu is an antelope that the general public knows from films.",
    "The House of Commons debated creative work and human rights.",
    "All seats are reserved, and entry is free of charge.",
    "The library keeps a copy of all documentation.",
    "Mozilla released software for BSD and other systems.",
    "The attribution of the painting is of lesser commercial interest.",
    "Register a domain to share your project with the public.",
    "Tous les droits de douane sont payés.",
    "Todos los ciudadanos tienen derechos.",
    "Copyright 2020 the authors.",
)

_NOTICE_VARIANTS = 16
_MIN_WORDS_FOR_DROPOUT = 8
_WORD_DROPOUT_RATE = 0.15


def generate_labelled_paragraphs(
    families: Mapping[str, LicenseFamily],
) -> Iterator[tuple[str, str]]:
    """Yield (family, paragraph) examples, augmented with word dropout and distractor sentences."""
    rng = random.Random(0)

    def maybe_add_distractor(text: str) -> str:
        return (
            f"{rng.choice(_NON_LICENSE_SENTENCES)} {text}"
            if rng.random() < 0.5
            else text
        )

    classes = {
        **families,
        UNKNOWN: LicenseFamily(_OTHER_LICENCES, _NON_LICENSE_SENTENCES),
    }
    for family, (names, notices) in classes.items():
        for name in names:
            for template in _CITATION_TEMPLATES:
                yield family, maybe_add_distractor(template.format(name))
        for notice in notices:
            words = notice.split()
            dropout_rate = (
                _WORD_DROPOUT_RATE if len(words) >= _MIN_WORDS_FOR_DROPOUT else 0
            )
            for _ in range(_NOTICE_VARIANTS):
                yield family, maybe_add_distractor(
                    " ".join(word for word in words if rng.random() >= dropout_rate)
                )
