from stockframe.cli import main

main()
