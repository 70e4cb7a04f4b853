"""Names, grant phrases and standard notices for common license families."""

# Common names and SPDX identifiers for each license family.
LICENSE_NAMES = {
    "mit": ("MIT License", "MIT", "Expat License"),
    "apache": ("Apache License", "Apache Software License", "Apache-2.0"),
    "bsd": ("BSD License", "BSD-style license", "BSD-2-Clause", "BSD-3-Clause"),
    "gpl": (
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ),
    "lgpl": ("GNU Lesser General Public License", "GNU LGPL", "LGPL-2.1", "LGPL-3.0"),
    "agpl": ("GNU Affero General Public License", "GNU AGPL", "AGPL-3.0"),
    "mpl": ("Mozilla Public License", "MPL-2.0"),
    "cc-by": (
        "Creative Commons Attribution 4.0",
        "Creative Commons Attribution License",
        "CC BY 4.0",
    ),
    "cc-by-sa": ("Creative Commons Attribution-ShareAlike", "CC BY-SA"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial", "CC BY-NC"),
    "cc-by-nd": ("Creative Commons Attribution-NoDerivatives", "CC BY-ND"),
    "public-domain": ("CC0", "Unlicense"),
}

# License grant phrases, with a placeholder for the license name.
GRANT_TEMPLATES = (
    "under the {}",
    "under {}",
    "under a {}",
    "terms of the {}",
    "SPDX-License-Identifier: {}",
)

# Excerpts from each family's standard license notices.
NOTICES = {
    "mit": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
        "The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software",
    ),
    "apache": ("you may not use this file except in compliance with the License",),
    "bsd": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    "mpl": (
        "If a copy of the MPL was not distributed with this file, You can obtain one",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "dedicated to the public domain",
        "released into the public domain",
    ),
    "proprietary": (
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without prior written permission",
    ),
}

# Boilerplate that often surrounds a grant but does not identify the license family.
GRANT_PREFIXES = (
    "",
    "Licensed",
    "Released",
    "Distributed",
    "This work is licensed",
    "This project is available",
    "This program is free software: you can redistribute it and/or modify it under the",
)
GRANT_SUFFIXES = (
    "",
    "4.0",
    "Version 2.0",
    "version 3",
    "or any later version",
    "see the LICENSE file",
)

# Synthetic sentences that use license vocabulary without granting a known license.
HARD_NEGATIVES = (
    "She renewed her driving license under the new rules",
    "The bar is licensed to sell wine under the terms of the lease",
    "He studied at MIT and later worked for the general public",
    "The Apache lived in the south west",
    "All tables are reserved and human rights are discussed",
    "The report was released under the freedom of information act",
    "This work is licensed under the Example Corporation License, version 2.0",
    "Creative people met on the commons",
    "A public domain name is available free of charge",
    "The gnu is a lesser known antelope",
    "Permission is granted to leave early",
)


def default_templates() -> dict[str, list[str]]:
    """Return the template texts used to confirm each license family."""
    return {
        family: [
            *(
                grant.format(name)
                for name in LICENSE_NAMES.get(family, ())
                for grant in GRANT_TEMPLATES
            ),
            *NOTICES.get(family, ()),
        ]
        for family in {**LICENSE_NAMES, **NOTICES}
    }
