"""Default templates for licence scanning."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class LicenceTemplate:
    """The standard wording of a notice and the key phrases a text must contain to match it.

    The first key phrase anchors the match position. The others may appear anywhere nearby.
    """

    label: str
    notice: str
    key_phrases: tuple[str, ...]


# Short markers that identify a licence family regardless of context.
MARKS = (
    LicenceTemplate("cc-by", "CC BY", ("CC BY",)),
    LicenceTemplate("gpl", "General Public License", ("General Public License",)),
    LicenceTemplate("reserved", "All rights reserved", ("All rights reserved",)),
)

# The identifying sentences of common public licences.
NOTICES = (
    LicenceTemplate(
        "agpl",
        "under the terms of the GNU Affero General Public License",
        ("Affero General Public License",),
    ),
    LicenceTemplate(
        "apache-2.0",
        "Licensed under the Apache License, Version 2.0",
        ("Apache License", "2.0"),
    ),
    LicenceTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        ("Redistribution and use in source and binary forms", "are permitted"),
    ),
    LicenceTemplate(
        "cc-by",
        "licensed under a Creative Commons Attribution 4.0 International License",
        ("Creative Commons Attribution",),
    ),
    LicenceTemplate("cc-by-nc", "Licensed under CC BY-NC 4.0", ("CC BY-NC",)),
    LicenceTemplate(
        "cc-by-nc",
        "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
        ("Attribution-NonCommercial", "Creative Commons"),
    ),
    LicenceTemplate("cc-by-nd", "Licensed under CC BY-ND 4.0", ("CC BY-ND",)),
    LicenceTemplate("cc-by-sa", "Licensed under CC BY-SA 4.0", ("CC BY-SA",)),
    LicenceTemplate(
        "cc-by-sa",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
        ("Attribution-ShareAlike", "Creative Commons"),
    ),
    LicenceTemplate("cc0", "CC0 1.0 Universal Public Domain Dedication", ("CC0 1.0",)),
    LicenceTemplate(
        "gpl-2.0",
        "licensed under the GNU General Public License, version 2",
        ("GNU General Public License", "version 2"),
    ),
    LicenceTemplate(
        "gpl-3.0",
        "licensed under the GNU General Public License, version 3",
        ("GNU General Public License", "version 3"),
    ),
    LicenceTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted",
        ("Permission to use, copy, modify", "with or without fee"),
    ),
    LicenceTemplate(
        "lgpl",
        "under the terms of the GNU Lesser General Public License",
        ("Lesser General Public License",),
    ),
    LicenceTemplate("mit", "Released under the MIT License", ("MIT License",)),
    LicenceTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        (
            "Permission is hereby granted, free of charge",
            "obtaining a copy of this software",
        ),
    ),
    LicenceTemplate(
        "mpl-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
        ("Mozilla Public License", "2.0"),
    ),
    LicenceTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
        ("free and unencumbered software", "public domain"),
    ),
)
