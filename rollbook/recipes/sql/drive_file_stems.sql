SELECT file_path, parse_filename(file_path, true, 'forward_slash') AS stem FROM export_files
