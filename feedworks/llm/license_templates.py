"""Names and standard notices of common licence families, as published by their stewards."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A licence family's commonly cited ``names`` and excerpts from its standard ``notices``."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()

    def templates(self) -> list[str]:
        return [
            *(
                template.format(name)
                for name in self.names
                for template in GRANT_TEMPLATES
            ),
            *self.notices,
        ]


GRANT_TEMPLATES = (
    "Licensed under the {}.",
    "Licensed under {}.",
    "Released under the {}.",
    "This work is licensed under the {}.",
    "This software is distributed under the terms of the {}.",
    "Content is available under {}.",
    "SPDX-License-Identifier: {}",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of "
    "the GNU {} Public License as published by the Free Software Foundation, either version 3 of "
    "the License, or (at your option) any later version."
)


def _build_gnu_family(variant: str, abbreviation: str, *versions: str) -> LicenseFamily:
    names = [
        f"GNU {variant} Public License",
        f"GNU {abbreviation}",
        f"{abbreviation}-3.0-or-later",
    ]
    for version in versions:
        names += (
            f"GNU {variant} Public License, version {version}",
            f"{abbreviation}v{version}",
        )
    return LicenseFamily(tuple(names), (_GNU_NOTICE.format(variant),))


def _build_creative_commons_family(terms: str, abbreviation: str) -> LicenseFamily:
    full_name = f"Creative Commons {terms}"
    short_names = (f"CC {abbreviation} {version}" for version in ("2.0", "3.0", "4.0"))
    return LicenseFamily(
        (f"{full_name} License", f"{full_name} 4.0 International License", *short_names)
    )


LICENSE_FAMILIES = {
    "mit": LicenseFamily(
        ("MIT License", "MIT licence", "MIT", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
            'software and associated documentation files (the "Software"), to deal in the Software '
            "without restriction",
            "The above copyright notice and this permission notice shall be included in all copies "
            "or substantial portions of the Software.",
        ),
    ),
    "apache": LicenseFamily(
        (
            "Apache License, Version 2.0",
            "Apache License",
            "Apache Software License",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this '
            "file except in compliance with the License.",
            "Licensed to the Apache Software Foundation (ASF) under one or more contributor "
            "license agreements.",
        ),
    ),
    "bsd": LicenseFamily(
        (
            "BSD License",
            "BSD-3-Clause",
            "BSD-2-Clause",
            "New BSD License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are "
            "permitted provided that the following conditions are met:",
        ),
    ),
    "isc": LicenseFamily(
        ("ISC License", "ISC licence", "ISC"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with "
            "or without fee is hereby granted",
        ),
    ),
    "mpl": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "gpl": _build_gnu_family("General", "GPL", "2", "3"),
    "lgpl": _build_gnu_family("Lesser General", "LGPL", "2.1", "3"),
    "agpl": _build_gnu_family("Affero General", "AGPL", "3"),
    "cc-by": _build_creative_commons_family("Attribution", "BY"),
    "cc-by-sa": _build_creative_commons_family("Attribution-ShareAlike", "BY-SA"),
    "cc-by-nd": _build_creative_commons_family("Attribution-NoDerivatives", "BY-ND"),
    "cc-by-nc": LicenseFamily(
        _build_creative_commons_family("Attribution-NonCommercial", "BY-NC").names
        + ("CC BY-NC-SA 4.0", "CC BY-NC-ND 4.0")
    ),
    "public-domain": LicenseFamily(
        ("CC0 1.0 Universal Public Domain Dedication", "CC0-1.0", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        (),
        (
            "All rights reserved.",
            "Proprietary and confidential.",
            "Unauthorized copying of this file, via any medium, is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Training examples for the unknown class, in addition to the corpus: grants of licences outside
# the families above, and ordinary sentences with similar vocabulary.
HARD_NEGATIVES = LicenseFamily(
    (
        "Eclipse Public License, version 2.0",
        "European Union Public Licence",
        "Open Government Licence",
        "SIL Open Font License",
        "Artistic License 2.0",
        "Boost Software License",
        "GNU Free Documentation License",
        "same terms",
    ),
    (
        "The prisoner was released under the terms of the treaty.",
        "You may not drive without a license.",
        "The premises are licensed to serve the general public.",
        "They studied at MIT and worked on the Apache web server.",
        "All seats are reserved, and all have the same rights.",
        "Version 2.0 of the software was released free of charge.",
        "Permission was granted by the House of Commons.",
    ),
)
