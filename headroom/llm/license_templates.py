"""License notice templates used by the license scanner."""

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenseTemplate:
    """A license notice template. Braces mark key phrases, which must match word for word.

    The first key phrase determines the notice's position. Other words may be missing or slightly
    shifted, as long as the IDF-weighted fraction of matched words is at least ``min_score``.
    """

    name: str
    label: str
    text: str
    min_score: float = 0.6


# Short phrases that identify a license regardless of context.
BASE_PHRASES = (
    LicenseTemplate("mit-phrase", "mit", "{under the MIT License}"),
    LicenseTemplate("apache-2-phrase", "apache-2", "{Apache License, Version 2}"),
    LicenseTemplate("cc-by-nc-phrase", "cc-by-nc", "{CC BY-NC}"),
)

# Standard notices and opening sentences of common licenses.
NOTICES = (
    LicenseTemplate(
        "mit-grant",
        "mit",
        "{Permission is hereby granted, free of charge}, to any person obtaining a copy of this "
        "software and associated documentation files (the Software), to deal in the Software "
        "{without restriction}",
    ),
    LicenseTemplate(
        "apache-2-address", "apache-2", "{apache.org/licenses/LICENSE-2.0}"
    ),
    LicenseTemplate(
        "bsd-grant",
        "bsd",
        "{Redistribution and use in source and binary forms}, with or without modification, are "
        "{permitted} provided that the following conditions are met",
    ),
    LicenseTemplate(
        "isc-grant",
        "isc",
        "{Permission to use, copy, modify}, and/or distribute this software for any purpose "
        "{with or without fee} is hereby granted",
    ),
    LicenseTemplate(
        "gpl-2-name", "gpl-2", "under the {GNU General Public License}, {version 2}"
    ),
    LicenseTemplate(
        "gpl-3-name", "gpl-3", "under the {GNU General Public License}, {version 3}"
    ),
    *(
        LicenseTemplate(
            f"gpl-{version}-header",
            f"gpl-{version}",
            "you can redistribute it and/or modify it under the terms of the {GNU General Public "
            f"License}} as published by the Free Software Foundation, either {{version {version}}}",
        )
        for version in (2, 3)
    ),
    LicenseTemplate(
        "lgpl-name", "lgpl", "under the {GNU Lesser General Public License}"
    ),
    LicenseTemplate(
        "agpl-name", "agpl", "under the {GNU Affero General Public License}"
    ),
    LicenseTemplate("mpl-2-name", "mpl-2", "the {Mozilla Public License}, v. {2.0}"),
    LicenseTemplate("epl-name", "epl", "the {Eclipse Public License}"),
    LicenseTemplate(
        "cc-by-name", "cc-by", "{Creative Commons Attribution 4.0} International"
    ),
    LicenseTemplate("cc-by-short", "cc-by", "{CC BY 4.0}"),
    LicenseTemplate(
        "cc-by-sa-name", "cc-by-sa", "{Creative Commons Attribution-ShareAlike}"
    ),
    LicenseTemplate("cc-by-sa-short", "cc-by-sa", "{CC BY-SA}"),
    LicenseTemplate(
        "cc-by-nc-name", "cc-by-nc", "{Creative Commons Attribution-NonCommercial}"
    ),
    LicenseTemplate("cc-by-nd-short", "cc-by-nd", "{CC BY-ND}"),
    LicenseTemplate("cc0-name", "cc0", "{CC0 1.0} Universal"),
    LicenseTemplate(
        "unlicense-grant",
        "unlicense",
        "This is {free and unencumbered software} released into the {public domain}",
    ),
    LicenseTemplate("rights-reserved", "all-rights-reserved", "{All rights reserved}"),
)

# Maps SPDX identifiers to license labels.
_SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD": "bsd",
    "ISC": "isc",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL": "lgpl",
    "AGPL": "agpl",
    "MPL-2.0": "mpl-2",
}
SPDX_TAGS = tuple(
    LicenseTemplate(
        f"{label}-spdx", label, f"{{SPDX-License-Identifier: {identifier}}}"
    )
    for identifier, label in _SPDX_LABELS.items()
)

TEMPLATES = BASE_PHRASES + NOTICES + SPDX_TAGS
