SELECT above AS ancestor_href, href AS descendant_href, depth FROM climbs WHERE depth > 0
