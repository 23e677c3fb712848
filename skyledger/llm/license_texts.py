"""License family names and standard notices used to train the classifier."""

from typing import NamedTuple


class LicenseFamily(NamedTuple):
    """A license family's name variants and standalone notices."""

    names: tuple[str, ...]
    notices: tuple[str, ...] = ()


def _build_gnu_family(title: str, acronym: str, *versions: str) -> LicenseFamily:
    names = [title, f"GNU {acronym}", f"{acronym} License"]
    for version in versions:
        short_version = version.removesuffix(".0")
        names += [
            f"{title}, version {short_version}",
            f"{acronym}-{version}",
            f"GNU {acronym}v{short_version}",
        ]
    notice = (
        "This program is free software: you can redistribute it and/or modify it under the terms"
        f" of the {title} as published by the Free Software Foundation."
    )
    return LicenseFamily(tuple(names), (notice,))


def _build_creative_commons_family(*variants: str) -> LicenseFamily:
    terms = {
        "BY": "Attribution",
        "SA": "ShareAlike",
        "NC": "NonCommercial",
        "ND": "NoDerivatives",
    }
    names = []
    for variant in variants:
        title = "Creative Commons " + "-".join(
            terms[code] for code in variant.split("-")
        )
        names += [f"CC {variant}", f"CC {variant} 3.0", f"CC {variant} 4.0"]
        names += [f"{title} License", f"{title} 4.0 International License"]
    return LicenseFamily(tuple(names))


FAMILIES = {
    "MIT": LicenseFamily(
        ("MIT", "MIT License", "MIT Licence", "Expat License"),
        (
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
            ' software and associated documentation files (the "Software"), to deal in the Software'
            " without restriction.",
        ),
    ),
    "BSD": LicenseFamily(
        (
            "BSD License",
            "BSD Licence",
            "BSD-2-Clause",
            "BSD 3-Clause License",
            "BSD-style license",
        ),
        (
            "Redistribution and use in source and binary forms, with or without modification, are"
            " permitted provided that the following conditions are met.",
        ),
    ),
    "ISC": LicenseFamily(
        ("ISC", "ISC License"),
        (
            "Permission to use, copy, modify, and/or distribute this software for any purpose with"
            " or without fee is hereby granted.",
        ),
    ),
    "Apache": LicenseFamily(
        (
            "Apache License",
            "Apache Licence",
            "Apache License, Version 2.0",
            "Apache-2.0",
        ),
        (
            'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this'
            " file except in compliance with the License.",
        ),
    ),
    "MPL": LicenseFamily(
        ("Mozilla Public License", "Mozilla Public License, version 2.0", "MPL-2.0"),
        (
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        ),
    ),
    "GPL": _build_gnu_family("GNU General Public License", "GPL", "2.0", "3.0"),
    "LGPL": _build_gnu_family(
        "GNU Lesser General Public License", "LGPL", "2.1", "3.0"
    ),
    "AGPL": _build_gnu_family("GNU Affero General Public License", "AGPL", "3.0"),
    "CC-BY": _build_creative_commons_family("BY"),
    "CC-BY-SA": _build_creative_commons_family("BY-SA"),
    "CC-BY-ND": _build_creative_commons_family("BY-ND"),
    "CC-BY-NC": _build_creative_commons_family("BY-NC", "BY-NC-SA", "BY-NC-ND"),
    "public-domain": LicenseFamily(
        ("CC0", "CC0 1.0 Universal", "Unlicense"),
        (
            "This is free and unencumbered software released into the public domain.",
            "This work is dedicated to the public domain.",
        ),
    ),
    "proprietary": LicenseFamily(
        ("proprietary license",),
        (
            "All rights reserved.",
            "Copyright (c) the publisher. All rights reserved.",
            "Proprietary and confidential. Unauthorized copying is strictly prohibited.",
            "No part of this publication may be reproduced without prior written permission.",
        ),
    ),
}

# Templates for sentences that grant a license by name.
GRANTS = (
    "Licensed under {}.",
    "Licensed under the {}.",
    "Released under the {}.",
    "Distributed under the terms of the {}.",
    "This work is licensed under the {}.",
    "This project is licensed under a {}.",
    "Content is available under {} unless otherwise noted.",
    "Use of this source code is governed by the {}.",
    "SPDX-License-Identifier: {}",
    "License: {}",
)

# Name templates for unknown licenses; the placeholder can be any word.
OTHER_NAMES = (
    "{} License",
    "{} Licence",
    "{} Public License",
    "{} Public License, version 3",
    "{} License, Version 2.0",
    "{} Software License 1.0",
    "Open {} License 4.0",
    "{} Free Documentation License",
)

# Hard negatives: sentences that use license vocabulary without granting or reserving rights.
ORDINARY_SENTENCES = (
    "The museum is open to the general public and free of charge.",
    "You need a fishing license, and a licence for the boat.",
    "The nurse is licensed to work in the state.",
    "Version 2.0 was released in March, and version 3 is under way.",
    "The prisoners were released under the terms of the treaty.",
    "They studied at MIT and wrote software for the Apache web server.",
    "All seats are reserved, and all people have equal rights.",
    "The gnu grazes under the trees of the reserve.",
    "The house of commons published a creative report on international trade.",
    "Permission was granted to use the hall for any purpose.",
    "This work is part of a project that is governed by the foundation.",
    "The source of this file is not available, unless you have a copy.",
    "Food was distributed without restriction, provided that conditions allowed it.",
)
