"""Default key phrases and notice templates for license detection."""

# Maps key phrases to license labels. A phrase matches wherever its words appear consecutively.
KEY_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}

# Maps distinctive sentences from public licenses and their standard notices to license labels.
TEMPLATES = {
    "Licensed under the Apache License, Version 2.0": "apache-2.0",
    "Released under the MIT License": "mit",
    "Licensed under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met": "bsd",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "GNU General Public License, version 2": "gpl-2.0",
    "GNU General Public License, version 3": "gpl-3.0",
    "GNU Lesser General Public License": "lgpl",
    "GNU Affero General Public License": "agpl",
    "GNU Free Documentation License": "gfdl",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2.0",
    "made available under the terms of the Eclipse Public License": "epl",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC0 1.0 Universal Public Domain Dedication": "cc0",
    "licensed under a Creative Commons Attribution License": "cc-by",
    "Licensed under CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "Licensed under CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "Licensed under CC BY-ND": "cc-by-nd",
    "Creative Commons Attribution-NoDerivatives": "cc-by-nd",
}
