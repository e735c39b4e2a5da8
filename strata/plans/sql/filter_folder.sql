-- Files of the sent folder, matched as a whole path segment.
SELECT path FROM mail_files WHERE contains(path, '/sent/')
